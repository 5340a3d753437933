"""Validation rules. Each expression is true when a value violates the rule. Nulls are never violations."""

from __future__ import annotations

import math
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import isnan, length, lit, lower, split_part

from martsmith.functions.text import is_full_match, trim_spaces

# Japanese mobile and landline numbers, written with hyphens.
PHONE_PATTERN = r"0\d{1,3}-\d{4}-\d{4}"


def out_of_range(value: Column, min_value: float, max_value: float) -> Column:
    """Flag values below ``min_value`` or above ``max_value``."""
    return ~value.between(min_value, max_value)


def invalid_amount(
    value: Column, min_value: float = 0, max_value: float = 10_000_000
) -> Column:
    """Flag out-of-range amounts. NaN and infinite values are flagged regardless of the bounds."""
    as_double = value.cast("double")
    return (
        out_of_range(value, min_value, max_value)
        | isnan(as_double)
        | (F.abs(as_double) == math.inf)
    )


def invalid_percentage(value: Column, as_fraction: bool = False) -> Column:
    """Flag values outside [0, 100], or outside [0, 1] if ``as_fraction`` is set."""
    return out_of_range(value, 0, 1 if as_fraction else 100)


def malformed_phone(phone: Column) -> Column:
    """Flag strings that do not fully match ``PHONE_PATTERN``."""
    return ~is_full_match(phone, PHONE_PATTERN)


def denied_email_domain(email: Column, denied_domains: Iterable[str]) -> Column:
    """Flag email addresses whose domain is on the denylist, ignoring case.

    The domain is the text between the first ``@`` and the next one, or the end of the string.
    """
    domain = lower(split_part(email, lit("@"), lit(2)))
    return domain.isin([name.lower() for name in denied_domains])


def invalid_length(text: Column, min_length: int = 1, max_length: int = 255) -> Column:
    """Flag strings whose trimmed length, in code points, is out of range."""
    return out_of_range(length(trim_spaces(text)), min_length, max_length)
