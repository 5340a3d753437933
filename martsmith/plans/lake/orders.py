"""Append-only order table, loaded incrementally after each batch.

Each run appends only rows newer than the high-water mark (the table's latest order time). This scans the exports
without joining to the table, but drops late-arriving rows. ``delivery_accounting`` reports how many; use the
streaming ingest to keep them.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit, when

from martsmith.operators.frames import alias_columns, union_all, fill_nulls_with_zero
from martsmith.operators.incremental import (
    DailyPartitionedTable,
    passes_high_water_mark,
    with_high_water_mark,
)
from martsmith.plans.cafe.loading import (
    has_required_fields,
    readable_orders,
    parse_orders,
)
from martsmith.sources.cafe import ORDERS, read_exports
from martsmith.sources.scratch import materialize

log = logging.getLogger(__name__)

TimeRange = tuple[datetime | None, datetime | None]


def get_order_table(spark: SparkSession, table_dir: str) -> DailyPartitionedTable:
    """Return the order table, partitioned by the UTC date of ``ordered_at``."""
    return DailyPartitionedTable(
        spark, table_dir, time_column="ordered_at", day_column="order_day"
    )


def append_orders(
    spark: SparkSession,
    exports_dir: str,
    table_dir: str,
    batch_no: int,
    with_coupon: bool = False,
) -> int:
    """Incrementally load the CSV batches up to ``batch_no`` and return the number of rows appended.

    Only the high-water mark determines which rows are new, so files added late to an earlier batch are still read
    and reruns are idempotent. The first run ``with_coupon`` adds the coupon column to the table schema; existing
    files are not rewritten and return null for it.
    """
    orders = get_order_table(spark, table_dir)
    previous_commit = orders.table.head()
    raw_orders = read_exports(spark, exports_dir, [ORDERS])[ORDERS].filter(
        col("batch_no") <= batch_no
    )
    valid_df = readable_orders(raw_orders)
    commit = orders.append_newer(
        valid_df if with_coupon else valid_df.drop("coupon_discount"), batch_no=batch_no
    )
    if previous_commit and previous_commit.schema.names != commit.schema.names:
        log.info(
            "columns were %s and are now %s",
            previous_commit.schema.names,
            commit.schema.names,
        )
        log.info(
            "rows by whether they have a coupon: %s",
            dict(count_coupon_usage(orders.read()).collect()),
        )
    return commit.rows_written


def get_accepted_orders(raw_orders: DataFrame) -> DataFrame:
    """Return the rows that running ``append_orders`` once per batch would write, without running the loads."""
    orders = with_high_water_mark(readable_orders(raw_orders), "batch_no", "ordered_at")
    return orders.filter(passes_high_water_mark("ordered_at")).drop(
        "high_water_mark", "coupon_discount"
    )


def backfill_orders(raw_orders: DataFrame, table_dir: str) -> DailyPartitionedTable:
    """Backfill a new table from all historical batches in one commit. Incremental loads can resume from it."""
    orders = get_order_table(raw_orders.sparkSession, table_dir)
    if orders.table.head():
        raise FileExistsError(f"{table_dir} already holds a table")
    last_batch_no = raw_orders.agg(coalesce(F.max("batch_no"), lit(0))).first()[0]
    orders.append(get_accepted_orders(raw_orders), batch_no=last_batch_no)
    return orders


def count_coupon_usage(orders: DataFrame, *group_columns: str) -> DataFrame:
    """Count rows with and without a coupon."""
    has_coupon = col("coupon_discount").isNotNull().alias("has_coupon")
    return orders.groupBy(*group_columns, has_coupon).agg(count("*").alias("row_count"))


def summarize_time_ranges(
    orders: DailyPartitionedTable, ranges: Mapping[str, TimeRange]
) -> DataFrame:
    """Return the order count and total for each named half-open time range, logging the bytes each one scans."""

    def aggregate_range(
        name: str, start: datetime | None, end: datetime | None
    ) -> DataFrame:
        log.info("range %r reads %d bytes", name, orders.size(start, end))
        columns = alias_columns(
            range_name=lit(name),
            order_count=count("*"),
            order_total=F.sum("order_total"),
        )
        return orders.read(start, end).agg(*columns)

    return union_all(aggregate_range(name, *bounds) for name, bounds in ranges.items())


def delivery_accounting(raw_orders: DataFrame) -> DataFrame:
    """Count each batch's raw rows by load outcome, and total the orders permanently lost to the high-water mark.

    A dropped row counts as a lost order only if no other row with the same ``order_id`` was ever appended.
    """
    typed = parse_orders(raw_orders).withColumn(
        "ordered_at", when(has_required_fields(), col("ordered_at"))
    )
    parsed = materialize(
        typed.select("order_id", "ordered_at", "order_total", "batch_no")
    )
    orders = with_high_water_mark(parsed, "batch_no", "ordered_at")
    ordered_at = col("ordered_at")
    high_water_mark = col("high_water_mark")
    is_appended = ordered_at.isNotNull() & passes_high_water_mark("ordered_at")
    outcome_counts = orders.groupBy("batch_no", high_water_mark).agg(
        *alias_columns(
            delivered=count("*"),
            unreadable=count_if(ordered_at.isNull()),
            appended=count_if(is_appended),
            at_mark=count_if(ordered_at == high_water_mark),
            late=count_if(ordered_at < high_water_mark),
        )
    )
    dropped = (
        orders.filter(ordered_at <= high_water_mark)
        .select("batch_no", "order_id", "order_total")
        .distinct()
    )
    lost_totals = (
        dropped.join(
            orders.filter(is_appended).select("order_id").distinct(),
            "order_id",
            "left_anti",
        )
        .groupBy("batch_no")
        .agg(*alias_columns(lost_orders=count("*"), lost_total=F.sum("order_total")))
    )
    return fill_nulls_with_zero(
        outcome_counts.join(lost_totals, "batch_no", "left"),
        "lost_orders",
        "lost_total",
    )
