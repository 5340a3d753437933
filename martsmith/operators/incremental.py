"""Append-only event tables with hidden daily partitioning."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, collect_set, count

from martsmith.functions.times import utc_date
from martsmith.operators.frames import alias_columns
from martsmith.sources.scratch import materialized
from martsmith.sources.tables import Commit, Table, cluster_for_writing


class DailyPartitionedTable:
    """A table partitioned by the UTC date of ``time_column``. Callers use timestamps, not partition values."""

    def __init__(
        self, spark: SparkSession, path: str, time_column: str, day_column: str
    ):
        self.table = Table(spark, path, partition_by=day_column)
        self._time = time_column
        self._day = day_column

    def append(self, rows: DataFrame, **metadata: Any) -> Commit:
        """Append rows in a single commit."""
        dated_df = rows.withColumn(self._day, utc_date(self._time))
        return self.table.append(cluster_for_writing(dated_df, self._day), **metadata)

    def append_newer(self, rows: DataFrame, **metadata: Any) -> Commit:
        """Append rows strictly after the high-water mark (the latest timestamp), or all rows if the table is empty.

        The high-water mark is read from the latest partition only. Rows at or before it are permanently dropped.
        """
        if self.table.head() and (partitions := self.table.partitions()):
            latest_partition_df = self.table.read(partitions=partitions[-1:])
            rows = rows.filter(
                col(self._time) > latest_partition_df.agg(F.max(self._time)).scalar()
            )
        return self.append(rows, **metadata)

    def append_unseen(
        self, rows: DataFrame, keys: list[str], **metadata: Any
    ) -> Commit:
        """Append one row for each key not already in the table. Rows with the same key must be exact duplicates.

        Duplicates share a date, so only the partitions touched by the batch are scanned. Existing rows are
        semi-joined to the batch's keys, not the reverse, so that Spark can broadcast a small batch and avoid
        shuffling the table.
        """
        with materialized(rows.dropDuplicates(keys)) as batch_df:
            if self.table.head() is None:
                return self.append(batch_df, **metadata)
            partitions = batch_df.agg(
                collect_set(utc_date(self._time).cast("string"))
            ).first()[0]
            matched_keys = (
                self.table.read(partitions=partitions)
                .join(batch_df, keys, "left_semi")
                .select(*keys)
            )
            with materialized(matched_keys) as existing_keys:
                return self.append(
                    batch_df.join(existing_keys, keys, "left_anti"), **metadata
                )

    def read(
        self, start: datetime | None = None, end: datetime | None = None
    ) -> DataFrame:
        """Read rows from ``start`` (inclusive) to ``end`` (exclusive), pruning partitions outside the range."""
        rows = self.table.read(partitions=self._days_touching(start, end)).drop(
            self._day
        )
        if start:
            rows = rows.filter(col(self._time) >= start)
        if end:
            rows = rows.filter(col(self._time) < end)
        return rows

    def size(self, start: datetime | None = None, end: datetime | None = None) -> int:
        """Return the total size in bytes of the files that ``read`` scans for this range."""
        return self.table.size(self._days_touching(start, end))

    def partition_listing(self) -> DataFrame:
        """Return one row per partition with its ``record_count`` and its earliest and latest timestamps."""
        time_bounds = {
            f"first_{self._time}": F.min(self._time),
            f"last_{self._time}": F.max(self._time),
        }
        return (
            self.table.read()
            .groupBy(self._day)
            .agg(*alias_columns(record_count=count("*"), **time_bounds))
        )

    def _days_touching(
        self, start: datetime | None, end: datetime | None
    ) -> list[str] | None:
        if not start and not end:
            return None
        partitions = self.table.partitions()
        if start:
            partitions = [day for day in partitions if day >= _utc_day(start)]
        if end:
            partitions = [
                day
                for day in partitions
                if day <= _utc_day(end - timedelta(microseconds=1))
            ]
        return partitions


def with_high_water_mark(
    rows: DataFrame, run_column: str, time_column: str
) -> DataFrame:
    """Add the ``high_water_mark`` that applies to each row when runs are appended in ascending order.

    A run's latest row either advances the mark or is already at or below it, so the mark is the maximum timestamp
    of all earlier runs and no replay is needed. There is one mark per run regardless of run size, so the marks
    are computed in an unpartitioned window and broadcast, which avoids shuffling the input rows.
    """
    preceding_window = Window.orderBy(run_column).rowsBetween(
        Window.unboundedPreceding, -1
    )
    run_max_df = rows.groupBy(run_column).agg(F.max(time_column).alias("newest"))
    high_water_marks = run_max_df.select(
        run_column, F.max("newest").over(preceding_window).alias("high_water_mark")
    )
    return rows.join(broadcast(high_water_marks), run_column, "left").select(
        *rows.columns, "high_water_mark"
    )


def passes_high_water_mark(time_column: str) -> Column:
    """Return a predicate that is true if a row from ``with_high_water_mark`` would be appended."""
    return col("high_water_mark").isNull() | (col(time_column) > col("high_water_mark"))


def _utc_day(timestamp: datetime) -> str:
    return timestamp.astimezone(timezone.utc).date().isoformat()
