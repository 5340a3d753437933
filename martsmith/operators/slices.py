"""Joins for month-partitioned tables that shuffle rows directly to the tasks that write them.

A chain of joins shuffles increasingly wide rows once per join, and once more to partition them by month.
This module splits each month into slices: shuffle partitions of roughly equal size, one per task and output file.
Rows are shuffled to their slice once, while they are still narrow, and lookup tables are co-partitioned with
them. Only the per-month sizes are collected to the driver.
"""

from __future__ import annotations

import math
from datetime import date
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    col,
    collect_set,
    explode,
    get,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    trunc,
    when,
    xxhash64,
    year,
)

from martsmith.operators.joins import Salting, is_hot_key

# Each task holds its slice's lookup rows in memory: at most one join key's matches per row in the slice.
ROWS_PER_SLICE = 500_000

_SLICE = "_month_slice"


class MonthSlices:
    """Partition layout for ``rows``, or for any derived DataFrame that preserves their non-null ``day`` values.

    If ``weight`` names a column, months are sized by its sum instead of by row count. Assigning rows adds the
    ``month`` column, which holds the first day of their month.
    """

    def __init__(
        self, rows: DataFrame, day: str, month: str, weight: str | None = None
    ):
        self.day, self.month = day, month
        sizes = dict(
            rows.dropna(subset=day)
            .groupBy(_months_since_epoch(day))
            .agg(F.sum(weight or lit(1)))
            .collect()
        )
        self._months = range(min(sizes, default=0), max(sizes, default=0) + 1)
        counts = [
            math.ceil((sizes[index] or 1) / ROWS_PER_SLICE) if index in sizes else 0
            for index in self._months
        ]
        self._starts = lit([0, *accumulate(counts)])
        self._count = max(sum(counts), 1)

    def assign(
        self,
        rows: DataFrame,
        key: str,
        salting: Salting | None = None,
        group: Column | None = None,
    ) -> DataFrame:
        """Add each row's slice id without shuffling.

        Within a month, rows with the same ``key`` share a slice, except for hot keys when salting is enabled.
        If ``group`` is given, all keys in a group share a slice too. Each key must belong to only one group.
        """
        slice_hash = _distribution_hash(key, group)
        if salting:
            slice_hash = when(
                self._is_hot(rows, key, salting), salting.row_hash()
            ).otherwise(slice_hash)
        first, count = self._span(_months_since_epoch(self.day))
        return rows.withColumns(
            {
                self.month: trunc(self.day, "month"),
                _SLICE: _slice_from_hash(first, count, slice_hash),
            }
        )

    def group_by_owner(self, rows: DataFrame, key: str, owner_key: str) -> Column:
        """Return a ``group`` that co-locates each owner's keys, so its lookup rows go to one slice per month.

        Owners that are hot in ``rows`` are distributed by ``key`` instead, to avoid skew.
        """
        return when(
            is_hot_key(rows, owner_key, share=1 / self._count), xxhash64(key)
        ).otherwise(xxhash64(owner_key))

    def gather(self, assigned: DataFrame) -> DataFrame:
        """Repartition assigned rows by slice id."""
        return assigned.repartitionById(self._count, _SLICE)

    def lookup(
        self,
        rows: DataFrame,
        lookup_df: DataFrame,
        key: str,
        date_range_columns: tuple[str, str],
        how: str = "left",
        where: Column | None = None,
        salting: Salting | None = None,
        group: Column | None = None,
    ) -> DataFrame:
        """Repartition ``rows`` into slices by ``key`` and join them to ``lookup_df``, which has a few rows per key.

        A lookup row only matches in the months covered by its ``date_range_columns``, inclusive. It is replicated
        to its key's slice in each of those months, or to all their slices for a salted hot key. ``group`` must
        evaluate the same on both sides. Non-key columns present on both sides are taken from ``lookup_df``.
        """
        start_month, end_month = map(_months_since_epoch, date_range_columns)
        start_month = greatest(start_month, lit(self._months[0]))
        end_month = least(end_month, lit(self._months[-1]))
        first, count = self._span(col("_number"))
        targets = array(_slice_from_hash(first, count, _distribution_hash(key, group)))
        if salting:
            targets = when(
                self._is_hot(rows, key, salting), sequence(first, first + count - 1)
            ).otherwise(targets)
        replicated_df = (
            lookup_df.withColumn(key, col(key).try_cast(rows.schema[key].dataType))
            .withColumn(
                "_number",
                explode(
                    when(start_month <= end_month, sequence(start_month, end_month))
                ),
            )
            .withColumn(_SLICE, explode(when(count.isNotNull(), targets)))
            .withColumn(self.month, add_months(lit(date(1970, 1, 1)), col("_number")))
        )
        # With month as the first join key, the sort-merge join output is already sorted for a partitioned write.
        keys = [self.month, _SLICE, key]
        assigned = self.assign(rows, key, salting, group).drop(
            *(set(lookup_df.columns) - set(keys))
        )
        return _join_slice_lookup(
            self.gather(assigned),
            self.gather(replicated_df.drop("_number")).hint("merge"),
            keys,
            how,
            where,
        )

    def fetch(
        self,
        partitioned_df: DataFrame,
        lookup_df: DataFrame,
        keys: list[str],
        how: str,
        assigned: DataFrame,
        where: Column | None = None,
    ) -> DataFrame:
        """Join ``partitioned_df``, without reshuffling it, to ``lookup_df``, which has one or a few rows per key.

        Each slice receives one copy of the lookup rows it references. These are determined from ``assigned``,
        the same rows before their shuffle. ``where`` is an additional join condition.
        """
        slices_by_key = assigned.groupBy(*keys).agg(collect_set(_SLICE).alias(_SLICE))
        replicated_df = lookup_df.join(slices_by_key, keys).withColumn(
            _SLICE, explode(_SLICE)
        )
        return _join_slice_lookup(
            partitioned_df,
            self.gather(replicated_df).hint("shuffle_hash"),
            [_SLICE, *keys],
            how,
            where,
        )

    def _span(self, month_number: Column) -> tuple[Column, Column]:
        """Return a month's first slice id and its slice count. The count is null if it has no slices."""
        start, end = (
            get(self._starts, month_number - self._months[0] + offset)
            for offset in (0, 1)
        )
        return start, when(end > start, end - start)

    def _is_hot(self, rows: DataFrame, key: str, salting: Salting) -> Column:
        """Flag keys large enough to fill a slice, since adaptive query execution does not split skewed slices."""
        return is_hot_key(
            rows if salting.origin is None else salting.origin,
            key,
            share=1 / self._count,
        )


def _join_slice_lookup(
    rows: DataFrame,
    lookup_df: DataFrame,
    keys: list[str],
    how: str,
    where: Column | None,
) -> DataFrame:
    key_aliases = {key: f"_{key}_in_table" for key in keys}
    conditions = [col(key) == col(alias) for key, alias in key_aliases.items()]
    conditions.append(lit(True) if where is None else where)
    return rows.join(lookup_df.withColumnsRenamed(key_aliases), conditions, how).drop(
        *key_aliases.values()
    )


def _months_since_epoch(day: str) -> Column:
    return (year(day) - 1970) * 12 + F.month(day) - 1


def _distribution_hash(key: str, group: Column | None) -> Column:
    return xxhash64(key if group is None else group)


def _slice_from_hash(
    first_slice: Column, slice_count: Column, slice_hash: Column
) -> Column:
    return first_slice + pmod(slice_hash, slice_count).cast("int")
