"""Streaming jobs over the mall's incoming Parquet files: hourly order totals and payment mismatch alerts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, floor, lit, pmod
from pyspark.sql.streaming import StreamingQuery

from martsmith.functions.numbers import money_sum
from martsmith.functions.times import HOUR, floor_time
from martsmith.operators.frames import alias_columns, union_all
from martsmith.operators.joins import lookup
from martsmith.operators.merge import merge
from martsmith.plans.quality.business_rules import (
    PAYMENT_SALTING,
    filter_completed_payments,
    find_payment_mismatches,
)
from martsmith.sources.formats import PARQUET
from martsmith.sources.mall import SCHEMAS
from martsmith.sources.scratch import materialized
from martsmith.sources.tables import Store, cluster_for_writing
from martsmith.streaming.increments import (
    is_increment_committed,
    read_file_stream,
    start,
    collect_partition_values,
)

HOURLY, ALERTS = "hourly_orders", "payment_alerts"
ORDER_TOTALS = "order_totals"
WAITING = "waiting_payments"

# Orders and pending payments are partitioned by order ID range. IDs increase over time, so a micro-batch touches
# few partitions. Range numbers wrap around, which bounds the partition count regardless of the ID values.
IDS_PER_RANGE, ID_RANGES = 1_000_000, 10_000

_RANGE_COLUMN = "id_range"
_BUCKET_KEYS = ["bucket_start", "order_status"]
_ORDER_COLUMNS = ["order_id", "customer_id", "total_amount"]
_PAYMENT_COLUMNS = ["payment_id", "order_id", "payment_amount"]


def count_hourly_orders(
    spark: SparkSession, input_dir: str, output_dir: str, every: str | None = None
) -> StreamingQuery:
    """Maintain a table of order counts and sales per UTC hour and status, including the current partial hour.

    There is no watermark, so late-arriving orders are always counted. The state is one small row per hour and
    status, and partial aggregation before the shuffle keeps peak hours from causing skew.
    """
    orders_df = read_file_stream(spark, input_dir, PARQUET, SCHEMAS["mall_orders"])
    hourly_df = orders_df.groupBy(
        floor_time("created_at", HOUR).alias("bucket_start"), "order_status"
    ).agg(
        *alias_columns(
            order_count=count("*"),
            total_sales=money_sum("total_amount"),
            negative_amounts=count_if(col("total_amount") < 0),
            last_created_at=F.max("created_at"),
        )
    )
    output_store = Store(spark, output_dir)

    def upsert_batch(updates_df: DataFrame, batch_id: int) -> None:
        # Updated buckets contain full totals rather than deltas, so the upsert is idempotent.
        table = output_store.table(HOURLY)
        merge_result = merge(
            table.read() if table.head() else None, updates_df, _BUCKET_KEYS
        )
        table.commit(table.stage(merge_result.rows), "merge", increment=batch_id)

    return start(hourly_df, upsert_batch, output_store, every, output_mode="update")


def alert_on_payments(
    spark: SparkSession,
    orders_dir: str,
    payments_dir: str,
    output_dir: str,
    every: str | None = None,
) -> StreamingQuery:
    """Append an alert for each completed payment that differs from its order's total, regardless of arrival order.

    Without a watermark, a stream-stream join would keep every payment in state indefinitely and send all
    payments for an order to one task. This job stores a payment only until its order arrives, and matches
    them with a batch join that can be split across tasks.
    """
    orders_df = read_file_stream(
        spark, orders_dir, PARQUET, SCHEMAS["mall_orders"]
    ).select(*_ORDER_COLUMNS)
    payments_df = filter_completed_payments(
        read_file_stream(spark, payments_dir, PARQUET, SCHEMAS["mall_payments"])
    ).select(*_PAYMENT_COLUMNS)
    output_store = Store(spark, output_dir)
    is_payment = col("payment_id").isNotNull()

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        match_increment(
            output_store,
            batch_df.filter(~is_payment),
            batch_df.filter(is_payment),
            batch_id,
        )

    return start(
        union_all([orders_df, payments_df]), process_batch, output_store, every
    )


def match_increment(
    output_store: Store, orders_df: DataFrame, payments_df: DataFrame, batch_id: int
) -> None:
    """Reconcile one micro-batch of orders and completed payments, reading only the affected order ID partitions.

    The pending payments table is committed last. A retry after an earlier failure therefore sees it
    unchanged, and either recomputes the same alerts or skips them if they were already appended.
    """
    totals_table, pending_table = (
        output_store.table(name, partition_by=_RANGE_COLUMN)
        for name in (ORDER_TOTALS, WAITING)
    )
    alerts_table = output_store.table(ALERTS)
    if is_increment_committed(pending_table, batch_id):
        return
    id_range = pmod(floor(col("order_id") / IDS_PER_RANGE), lit(ID_RANGES))
    if not is_increment_committed(totals_table, batch_id):
        new_orders_df = orders_df.select(*_ORDER_COLUMNS, id_range.alias(_RANGE_COLUMN))
        totals_table.append(
            cluster_for_writing(new_orders_df, _RANGE_COLUMN), increment=batch_id
        )

    affected_partitions = collect_partition_values(
        union_all([orders_df, payments_df]), id_range
    )
    pending_df = payments_df.select(*_PAYMENT_COLUMNS, id_range.alias(_RANGE_COLUMN))
    if pending_table.head():
        pending_df = pending_table.read(partitions=affected_partitions).unionByName(
            pending_df
        )
    referenced_orders_df = totals_table.read(partitions=affected_partitions).join(
        pending_df.select("order_id").distinct(), "order_id", "left_semi"
    )
    with materialized(referenced_orders_df) as matched_orders_df:
        if not is_increment_committed(alerts_table, batch_id):
            alerts_table.append(
                find_payment_mismatches(pending_df, matched_orders_df),
                increment=batch_id,
            )
        unmatched_df = lookup(
            pending_df,
            matched_orders_df.select("order_id"),
            "order_id",
            "left_anti",
            salting=PAYMENT_SALTING,
        )
        pending_table.commit(
            pending_table.stage(
                cluster_for_writing(unmatched_df, _RANGE_COLUMN), affected_partitions
            ),
            "merge",
            increment=batch_id,
        )
