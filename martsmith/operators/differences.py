"""Row and table diffs. Comparisons are null-safe, and strings must match exactly."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, count_if, lit, struct

from martsmith.functions.labels import all_matching_labels
from martsmith.operators.frames import Keys, explode_records, key_list, alias_columns


def changed_columns(old: Column, new: Column, field_names: Iterable[str]) -> Column:
    """Return the ``field_names`` whose values differ between two structs, sorted by code point."""
    return all_matching_labels(
        {name: ~old[name].eqNullSafe(new[name]) for name in sorted(field_names)}
    )


def compare_tables(old_df: DataFrame, new_df: DataFrame, keys: Keys) -> DataFrame:
    """For each shared non-key column, count ``equal_rows`` and ``changed_rows`` among matched keys, along with
    removed and added keys. Both tables must be unique on ``keys``. A single join covers all columns.
    """
    keys = key_list(keys)
    columns = [
        name for name in old_df.columns if name in new_df.columns and name not in keys
    ]
    before, after = col("_before"), col("_after")
    joined_df = old_df.select(*keys, struct(*columns).alias("_before")).join(
        new_df.select(*keys, struct(*columns).alias("_after")), keys, "full"
    )
    is_matched = before.isNotNull() & after.isNotNull()
    equal_counts = array(
        *(
            count_if(is_matched & before[name].eqNullSafe(after[name]))
            for name in columns
        )
    )
    unmatched_counts = alias_columns(
        removed_rows=count_if(after.isNull()), added_rows=count_if(before.isNull())
    )
    totals_df = joined_df.agg(
        *alias_columns(matched=count_if(is_matched), equal=equal_counts),
        *unmatched_counts,
    )
    column_stats = explode_records(
        {"column_name": lit(name), "equal_rows": col("equal")[i]}
        for i, name in enumerate(columns)
    )
    changed_count = (col("matched") - col("equal_rows")).alias("changed_rows")
    return totals_df.select("*", column_stats).select(
        "column_name", "equal_rows", changed_count, "removed_rows", "added_rows"
    )
