"""Scalable row numbers, ranks, ntiles and exact quantiles.

A window function processes each group in one task, or the whole table if the window is unpartitioned. This
module uses range partitioning instead, which evenly splits even a very large group or run of ties. A row's
position is its index within its partition plus the sizes of all preceding partitions. Only those sizes, one
number per shuffle partition, are collected to the driver.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from fractions import Fraction
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    lit,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
    when,
)

from martsmith.operators.frames import Keys, explode_records, key_list, alias_columns
from martsmith.operators.joins import Salting, lookup
from martsmith.sources.scratch import materialize

# ``monotonically_increasing_id`` stores the row index within a partition in its lower 33 bits.
_PARTITION_ROW_INDEX_MASK = (1 << 33) - 1


class NumberedRows(NamedTuple):
    """A numbered DataFrame and its total row count."""

    rows: DataFrame
    total: int


def with_global_row_number(
    df: DataFrame, order_by: Sequence[Column | str], output_column: str = "position"
) -> NumberedRows:
    """Add a 1-based global row number. End ``order_by`` with a unique column to break ties deterministically."""
    sorted_df, total = _sort_with_partition_offsets(df, order_by, weight=lit(1))
    return NumberedRows(
        sorted_df.select(
            *df.columns, (col("_before") + col("_place") + 1).alias(output_column)
        ),
        total,
    )


def with_group_row_number(
    df: DataFrame, group_by: Keys, order_by: Sequence[str], output_column: str
) -> DataFrame:
    """Add a 1-based row number within each group, like ``row_number``. Null keys form one group."""
    keys = key_list(group_by)
    numbered_df = with_global_row_number(df, [*keys, *order_by], "_position").rows
    with_bounds_df = with_group_position_bounds(
        numbered_df, keys, "_position", first="_first", last="_last"
    )
    return with_bounds_df.select(
        *df.columns, (col("_position") - col("_first") + 1).alias(output_column)
    )


def with_ranks(df: DataFrame, key: str, measures: Mapping[str, Column]) -> NumberedRows:
    """Add an ascending rank per numeric measure (negate it for descending), breaking ties by the unique key.

    All measures share one sort of narrow rows, so additional rankings need no extra passes over the wide table.
    """
    df = materialize(df)
    entries = [
        {"_measure": lit(index), "_value": value}
        for index, value in enumerate(measures.values())
    ]
    numbered_df, entry_count = with_global_row_number(
        df.select(key, explode_records(entries)), ["_measure", "_value", key]
    )
    row_count = entry_count // len(measures)
    ranks = [
        F.max(
            when(col("_measure") == index, col("position") - index * row_count)
        ).alias(name)
        for index, name in enumerate(measures)
    ]
    return NumberedRows(df.join(numbered_df.groupBy(key).agg(*ranks), key), row_count)


def with_group_position_bounds(
    df: DataFrame, group_by: Keys, position_column: str, first: str, last: str
) -> DataFrame:
    """Add the first and last position of each row's group. For a group of ties, the first is the SQL rank."""
    keys = key_list(group_by)
    bounds_df = df.groupBy(*keys).agg(
        F.min(position_column).alias(first), F.max(position_column).alias(last)
    )
    return lookup(
        df,
        bounds_df,
        keys,
        "inner",
        null_matches=True,
        salting=Salting(position_column),
    )


def ntile_from_position(position: Column, row_count: int, num_tiles: int) -> Column:
    """Return the SQL ``ntile`` for a position. Tile sizes differ by at most one row, with larger tiles first."""
    tile_size, remainder = divmod(row_count, num_tiles)
    upper_bounds = [
        index * tile_size + min(index, remainder) for index in range(1, num_tiles)
    ]
    return sum(((position > bound).cast("int") for bound in upper_bounds), lit(1))


def with_report_position(report_df: DataFrame, *order_by: Column | str) -> DataFrame:
    """Add ``position`` to a report whose row count is bounded by a limit, a date range or a list of labels.

    This uses a single-partition window; use ``with_global_row_number`` for anything that grows with the data.
    """
    return report_df.withColumn(
        "position", row_number().over(Window.orderBy(*order_by))
    )


def exact_quantile(df: DataFrame, column: str, probability: float) -> DataFrame:
    """Return one row with the non-null ``value_count`` and the linearly interpolated ``quantile``.

    Spark's ``percentile`` collects every distinct value in one task. This runs a distributed sort of the
    distinct values instead and interpolates between the two on either side of the target index.
    """
    histogram_df = (
        df.groupBy(col(column).alias("value")).count().filter(col("value").isNotNull())
    )
    sorted_df, total = _sort_with_partition_offsets(
        histogram_df, ["value"], weight=col("count")
    )
    target_index = Fraction(str(probability)) * (total - 1)
    cumulative_count = col("_before") + F.sum("count").over(
        Window.partitionBy("_slice").orderBy("_place")
    )

    def get_value_at(index: int) -> Column:
        return F.min(when(col("up_to_here") > index, col("value"))).cast("double")

    lower = get_value_at(math.floor(target_index))
    upper = get_value_at(math.ceil(target_index))
    return sorted_df.withColumn("up_to_here", cumulative_count).agg(
        *alias_columns(
            value_count=lit(total).cast("bigint"),
            quantile=lower + (upper - lower) * float(target_index % 1),
        )
    )


def _sort_with_partition_offsets(
    df: DataFrame, order_by: Sequence[Column | str], weight: Column
) -> NumberedRows:
    """Sort and add the partition ID (``_slice``), row index (``_place``) and preceding partitions' weight (``_before``).

    Spark resamples range boundaries on every evaluation, so the rows are materialized before computing offsets.
    """
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    row_index = monotonically_increasing_id().bitwiseAND(_PARTITION_ROW_INDEX_MASK)
    indexed_df = materialize(
        sorted_df.withColumns({"_slice": spark_partition_id(), "_place": row_index})
    )
    weights = dict(indexed_df.groupBy("_slice").agg(F.sum(weight)).collect())
    offsets = [
        0,
        *accumulate(
            weights.get(index, 0) for index in range(max(weights, default=0) + 1)
        ),
    ]
    offset = lit(offsets).cast("array<bigint>")[col("_slice")]
    return NumberedRows(indexed_df.withColumn("_before", offset), total=offsets[-1])
