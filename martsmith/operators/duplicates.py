"""Duplicate key detection and deduplication.

Both use aggregations, so map-side partial aggregation limits skew: a key with millions of duplicates
shuffles only one row per task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, max_by

from martsmith.operators.frames import Keys, key_list


def keep_latest(
    df: DataFrame, keys: Keys, order_by: Column | str, count_as: str | None = None
) -> DataFrame:
    """Deduplicate by key, keeping the row with the greatest ``order_by`` value.

    ``order_by`` must be non-null and may tie only for exact duplicates; use a struct to break ties.
    ``count_as`` names an optional column with each key's row count before deduplication.
    """
    keys = key_list(keys)
    latest_values = [
        max_by(column, order_by).alias(column)
        for column in df.columns
        if column not in keys
    ]
    count_columns = [col("_rows").alias(count_as)] if count_as else []
    return (
        df.groupBy(*keys)
        .agg(count("*").alias("_rows"), *latest_values)
        .select(*df.columns, *count_columns)
    )


def repeated_keys(df: DataFrame, keys: Keys) -> DataFrame:
    """Return duplicate keys with their ``row_count``. Null counts as a value."""
    return (
        df.groupBy(*key_list(keys))
        .agg(count("*").alias("row_count"))
        .filter(col("row_count") > 1)
    )
