"""Native Spark expressions for splitting text into words and working with text spans.

A span is a struct with a zero-based ``start`` and an exclusive ``end``. All expressions operate on a single row,
require no shuffle, and run in near-linear time in the text length, regardless of the number of spans.
"""

from __future__ import annotations

import json
import string
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    call_function,
    coalesce,
    col,
    concat,
    concat_ws,
    from_json,
    get,
    greatest,
    left,
    length,
    lit,
    log2,
    regexp_extract_all,
    right,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    translate,
    upper,
    when,
)

from martsmith.operators.frames import alias_columns

ColumnFunction = Callable[[Column], Column]

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
CONTEXT_CHARACTERS = 40


def text_or_empty() -> Column:
    return coalesce(col("text"), lit(""))


def split_words(text: Column) -> Column:
    """Split the text into words on ASCII whitespace."""
    return regexp_extract_all(text, lit(WORD_PATTERN), 0)


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def let(value: Column, func: ColumnFunction) -> Column:
    """Return ``func(value)``, evaluating ``value`` once. Inside a lambda, Spark would re-evaluate it per element."""
    return transform(array(value), lambda bound: func(bound))[0]


def record(**fields: Column | str) -> Column:
    return struct(*alias_columns(**fields))


def literal_struct_array(rows: Sequence[Mapping[str, object]], schema: str) -> Column:
    """Embed rows in the query plan as an array of structs, so a single expression can apply a whole rule set."""
    return from_json(lit(json.dumps(rows)), f"array<struct<{schema}>>")


def find_matches(
    text: Column, pattern: Column | str, measure: ColumnFunction = length
) -> Column:
    """Return the leftmost non-overlapping regex matches. The pattern must not match the empty string.

    Each match is a span with offsets in the units of ``measure``. It includes the matched ``value`` and up to
    ``CONTEXT_CHARACTERS`` characters of context ``before`` and ``after`` it, truncated at adjacent matches.
    """
    pattern = lit(pattern)

    def build_spans(matches: Column, gaps: Column) -> Column:
        offset_deltas = transform(
            matches, lambda value, index: measure(gaps[index]) + measure(value)
        )
        return transform(
            _prefix_scan(
                offset_deltas,
                lambda current, previous: current + coalesce(previous, lit(0)),
            ),
            lambda end, index: record(
                start=end - measure(matches[index]),
                end=end,
                value=matches[index],
                before=right(gaps[index], lit(CONTEXT_CHARACTERS)),
                after=left(gaps[index + 1], lit(CONTEXT_CHARACTERS)),
            ),
        )

    return _apply_if_nonempty(
        regexp_extract_all(text, pattern, 0),
        lambda matches: let(
            split(text, pattern), lambda gaps: build_spans(matches, gaps)
        ),
    )


def group_overlapping_spans(spans: Column) -> Column:
    """Sort spans and group those that overlap, directly or transitively. ``start`` must be the first struct field."""

    def split_into_groups(sorted_spans: Column) -> Column:
        group_starts = let(
            _prefix_scan(sorted_spans["end"], greatest),
            lambda running_max_end: F.filter(
                _index_range(lit(0), size(sorted_spans)),
                lambda index: (index == 0)
                | (sorted_spans[index]["start"] >= get(running_max_end, index - 1)),
            ),
        )
        return let(
            group_starts,
            lambda starts: transform(
                starts,
                lambda start, index: _slice_array(
                    sorted_spans,
                    start,
                    coalesce(get(starts, index + 1), size(sorted_spans)),
                ),
            ),
        )

    return _apply_if_nonempty(sort_array(spans), split_into_groups)


def merge_spans(spans: Column) -> Column:
    """Merge overlapping spans and return them in text order. Other fields come from each group's first span."""
    return transform(
        group_overlapping_spans(spans),
        lambda group: group[0].withField("end", array_max(group["end"])),
    )


def mask_spans(text: Column, spans: Column) -> Column:
    """Replace each span with a placeholder for its ``kind``, such as ``<EMAIL>``. Offsets are in code points."""

    def build_masked_text(characters: Column, merged: Column) -> Column:
        def build_segment(index: Column) -> Column:
            start = coalesce(get(merged, index - 1)["end"], lit(0))
            end = coalesce(get(merged, index)["start"], size(characters))
            placeholder = concat(lit("<"), upper(get(merged, index)["kind"]), lit(">"))
            return concat_ws("", _slice_array(characters, start, end), placeholder)

        return concat_ws("", transform(sequence(lit(0), size(merged)), build_segment))

    masked_text = let(
        split(text, ""),
        lambda characters: let(
            merge_spans(spans), lambda merged: build_masked_text(characters, merged)
        ),
    )
    return when(size(spans) > 0, masked_text).otherwise(text)


def format_spans(spans: Column) -> Column:
    """Format spans as a comma-separated string of ``kind:start:end`` entries."""
    return concat_ws(
        ",",
        transform(
            spans, lambda span: concat_ws(":", span["kind"], span["start"], span["end"])
        ),
    )


def _apply_if_nonempty(items: Column, func: ColumnFunction) -> Column:
    return let(
        items, lambda bound: when(size(bound) > 0, func(bound)).otherwise(array())
    )


def _prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an inclusive prefix scan by stride doubling. Appending one total at a time would be quadratic."""

    def scan_step(totals: Column, exponent: Column) -> Column:
        stride = call_function("shiftleft", lit(1), exponent)
        return transform(
            totals, lambda total, index: combine(total, get(totals, index - stride))
        )

    return let(
        values,
        lambda bound: aggregate(
            sequence(lit(0), log2(size(bound)).cast("int")), bound, scan_step
        ),
    )


def _index_range(start: Column, end: Column) -> Column:
    return when(start < end, sequence(start, end - 1)).otherwise(array())


def _slice_array(items: Column, start: Column, end: Column) -> Column:
    """Slice an array without Spark's ``slice``, which copies the whole array on every call inside a lambda."""
    return transform(_index_range(start, end), lambda index: get(items, index))
