"""Parser for delimited files exported by other tools, with one record per line.

Spark's CSV reader silently repairs unclosed quotes. This parser validates each line independently against the
dialect, so malformed lines are detected without affecting other records and large files remain splittable.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    size,
    substring,
    transform,
    when,
)

from martsmith.functions.labels import first_matching_label
from martsmith.functions.text import empty_to_null, is_full_match
from martsmith.operators.frames import explode_records, alias_columns


@dataclass(frozen=True)
class Dialect:
    """A dialect with optional quoting. In quoted fields, ``escape`` precedes each literal quote or escape character."""

    separator: str = ","
    quote: str = '"'
    escape: str = "\\"

    def split(self, line: Column) -> Column:
        """Split a line into unescaped values, with empty fields as null. Return null if the quoting is malformed."""
        separator, quote, escape = (
            rf"\x{{{ord(char):x}}}"
            for char in (self.separator, self.quote, self.escape)
        )
        escape_pattern = rf"{escape}([{quote}{escape}])"
        field_pattern = rf"({quote}(?:{escape_pattern}|[^{quote}])*+{quote}|[^{quote}{separator}]*+){separator}"

        def parse_field(raw_field: Column) -> Column:
            unescaped = regexp_replace(
                substring(raw_field, 2, length(raw_field) - 2), escape_pattern, "$1"
            )
            return empty_to_null(
                when(raw_field.startswith(self.quote), unescaped).otherwise(raw_field)
            )

        terminated_line = concat(line, lit(self.separator))
        values = transform(
            regexp_extract_all(terminated_line, lit(field_pattern), 1), parse_field
        )
        return when(is_full_match(terminated_line, f"(?:{field_pattern})++"), values)


def read_records(
    spark: SparkSession, folder: str, columns: Sequence[str], dialect: Dialect
) -> DataFrame:
    """Return one row per non-header line, with ``fields`` if valid or ``broken_line`` and ``reason`` if malformed."""
    # With quoting disabled and a newline separator, the CSV reader only skips headers and splits on line breaks.
    read_options = {"header": True, "sep": "\n", "quote": "", "escape": ""}
    lines = spark.read.options(**read_options).schema("line string").csv(folder)
    parsed = lines.select(
        "line", explode_records([{"values": dialect.split(col("line"))}])
    )
    values = col("values")
    reason = first_matching_label(
        {
            "broken quoting": values.isNull(),
            "wrong number of fields": size(values) != len(columns),
        }
    )
    return parsed.select(
        *alias_columns(
            fields=when(reason.isNull(), values),
            broken_line=when(reason.isNotNull(), col("line")),
        ),
        reason.alias("reason"),
    )
