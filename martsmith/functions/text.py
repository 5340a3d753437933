"""Cleaning and strict parsing of text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import btrim, concat, lit, nullif, regexp_like, when

# Unicode space separators (category Zs). Excludes tabs and line breaks.
SPACE_SEPARATORS = " \u00a0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a\u202f\u205f\u3000"

_INTEGER_PATTERN = r"-?\d{1,9}"
_LOCAL_DATETIME_PATTERN = r"(?!0000)\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(?:\.\d{1,6})?"
_UTC_OFFSET_PATTERN = r"(?:Z|[+-]\d\d:\d\d)"


def trim_spaces(text: Column | str) -> Column:
    """Trim leading and trailing space separators, including the ideographic space."""
    return btrim(text, lit(SPACE_SEPARATORS))


def is_blank(text: Column | str) -> Column:
    """Check whether a string is null, empty or contains only space separators."""
    return ~regexp_like(text, lit(f"[^{SPACE_SEPARATORS}]")).eqNullSafe(True)


def empty_to_null(text: Column | str) -> Column:
    """Convert empty strings to null, since delimited files cannot distinguish the two."""
    return nullif(text, lit(""))


def is_full_match(text: Column, pattern: str) -> Column:
    """Check whether the entire string matches. Unlike a ``$`` anchor, this rejects a trailing line break."""
    return text.rlike(rf"\A(?:{pattern})\z")


def parse_integer(text: Column) -> Column:
    """Parse an optional minus sign and one to nine ASCII digits as a bigint. Any other input returns null."""
    return when(is_full_match(text, _INTEGER_PATTERN), text.try_cast("bigint"))


def parse_iso_timestamp(text: Column) -> Column:
    """Parse an ISO 8601 timestamp, assuming UTC if it has no offset. Any other input returns null.

    A plain cast is too lenient (it accepts date-only and padded strings) and would apply the session time zone.
    """
    with_offset = when(
        is_full_match(text, _LOCAL_DATETIME_PATTERN), concat(text, lit("Z"))
    ).when(is_full_match(text, _LOCAL_DATETIME_PATTERN + _UTC_OFFSET_PATTERN), text)
    return with_offset.try_cast("timestamp")
