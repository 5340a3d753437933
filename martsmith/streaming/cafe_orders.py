"""Streaming jobs that maintain the orders table and customer summary from the cafe's CSV order files.

Duplicates and corrections can arrive arbitrarily late, so no watermark can bound the state.
Both jobs therefore keep state in their own tables, which is cheaper than using Spark's state store.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, inline, lit, pmod, struct, when, xxhash64
from pyspark.sql.streaming import StreamingQuery

from martsmith.operators.frames import alias_columns, union_all
from martsmith.operators.joins import Salting, lookup
from martsmith.plans.cafe.loading import (
    QUARANTINE,
    load_table,
    readable_orders,
    find_malformed_orders,
)
from martsmith.plans.lake.orders import get_order_table
from martsmith.sources import cafe
from martsmith.sources.scratch import materialized
from martsmith.sources.tables import Store, cluster_for_writing
from martsmith.streaming.increments import (
    is_increment_committed,
    read_file_stream,
    start,
    collect_partition_values,
)

ORDERS = "orders"
LEDGER = "order_ledger"
SUMMARY = "customer_summary"
BUCKET, BUCKETS = "bucket", 16


def ingest_orders(
    spark: SparkSession, input_dir: str, output_dir: str, every: str | None = None
) -> StreamingQuery:
    """Stream deduplicated orders, including late arrivals, into a date-partitioned table; quarantine malformed rows."""
    output = Store(spark, output_dir)
    return start(
        _read_order_stream(spark, input_dir),
        lambda raw_df, batch_id: ingest_increment(output, raw_df, batch_id),
        output,
        every,
    )


def ingest_increment(output: Store, raw_df: DataFrame, batch_id: int) -> None:
    """Apply one micro-batch of raw orders to the orders and quarantine tables."""
    quarantine = output.table(QUARANTINE)
    orders = get_order_table(output.spark, output.table(ORDERS).path)
    if not is_increment_committed(quarantine, batch_id):
        quarantine.append(find_malformed_orders(raw_df), increment=batch_id)
    if not is_increment_committed(orders.table, batch_id):
        orders.append_unseen(
            readable_orders(raw_df), ["order_id", "batch_no"], increment=batch_id
        )


def summarize_customers(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    every: str | None = None,
    buckets: int = BUCKETS,
) -> StreamingQuery:
    """Incrementally maintain order totals per customer. A newer version of an order replaces the previous one.

    The ledger and summary are hash-partitioned by key into ``buckets`` at creation, and a micro-batch reads only
    the buckets containing its keys. Choose the bucket count so that each ledger bucket will hold about 1 GB.
    """
    output = Store(spark, output_dir)
    order_stream = _read_order_stream(spark, input_dir)
    return start(
        order_stream,
        lambda raw_df, batch_id: summarize_increment(output, raw_df, batch_id, buckets),
        output,
        every,
    )


def summarize_increment(
    output: Store, raw_df: DataFrame, batch_id: int, buckets: int = BUCKETS
) -> None:
    """Apply one micro-batch of raw orders to the ledger and then to the summary.

    The ledger is append-only: a correction adds a reversal of the old entry plus a new entry. Most customers'
    totals are updated from the new entries alone. Min and max timestamps cannot be retracted incrementally, so
    in the rare case that a first or last order is retracted, that customer is recomputed from the ledger.
    """
    ledger, summary = (
        output.table(name, partition_by=BUCKET) for name in (LEDGER, SUMMARY)
    )
    if is_increment_committed(summary, batch_id):
        return
    buckets = ledger.note("buckets", buckets)
    if not is_increment_committed(ledger, batch_id):
        with materialized(
            _with_hash_bucket(load_table(cafe.ORDERS, raw_df), "order_id", buckets)
        ) as incoming_orders:
            affected_buckets = collect_partition_values(incoming_orders, BUCKET)
            entries = _build_ledger_entries(
                (
                    ledger.read(partitions=affected_buckets)
                    if ledger.head()
                    else incoming_orders.limit(0)
                ),
                incoming_orders,
            )
            ledger.append(
                cluster_for_writing(entries, BUCKET),
                increment=batch_id,
                buckets=buckets,
                touched=affected_buckets,
            )

    changes = _net_entries_by_order_time(
        ledger.read_added(ledger.note("touched")).filter(col("customer_id").isNotNull())
    )
    with materialized(changes) as changes:
        affected_buckets = collect_partition_values(
            _with_hash_bucket(changes, "customer_id", buckets), BUCKET
        )
        previous_totals = (
            summary.read(partitions=affected_buckets).drop(BUCKET)
            if summary.head()
            else changes.limit(0)
        )
        totals = _aggregate_totals(union_all([previous_totals, changes]))
        if not (
            customers_to_recompute := _find_customers_with_retracted_bounds(
                previous_totals, changes
            )
        ).isEmpty():
            customer_entries = lookup(
                ledger.read(),
                customers_to_recompute,
                "customer_id",
                "left_semi",
                salting=Salting("order_id"),
            )
            totals = totals.join(
                customers_to_recompute, "customer_id", "left_anti"
            ).union(_aggregate_totals(_net_entries_by_order_time(customer_entries)))
        summary_df = cluster_for_writing(
            _with_hash_bucket(totals.filter("order_count > 0"), "customer_id", buckets),
            BUCKET,
        )
        summary.commit(
            summary.stage(summary_df, replacing=affected_buckets),
            "merge",
            increment=batch_id,
        )


def _read_order_stream(spark: SparkSession, input_dir: str) -> DataFrame:
    return read_file_stream(
        spark, input_dir, cafe.ORDER_FILES, cafe.SCHEMAS[cafe.ORDERS]
    )


def _with_hash_bucket(df: DataFrame, key: str, buckets: int) -> DataFrame:
    return df.withColumn(BUCKET, pmod(xxhash64(key), lit(buckets)))


def _build_ledger_entries(ledger: DataFrame, incoming_orders: DataFrame) -> DataFrame:
    """Build an entry (``sign`` 1) for each new or updated order and a reversal (-1) for any entry it replaces."""
    entry = struct("batch_no", "customer_id", "ordered_at", "order_total")
    latest_entries = (
        ledger.join(incoming_orders, "order_id", "left_semi")
        .groupBy("order_id")
        .agg(F.max(entry).alias("old"))
    )

    old_entry = col("old")
    newer_orders = incoming_orders.join(latest_entries, "order_id", "left").filter(
        old_entry.isNull() | (col("batch_no") > old_entry["batch_no"])
    )
    signed_entries = array(
        entry.withField("sign", lit(1)), old_entry.withField("sign", lit(-1))
    )
    return newer_orders.select("order_id", BUCKET, inline(signed_entries)).filter(
        col("sign").isNotNull()
    )


def _net_entries_by_order_time(entries: DataFrame) -> DataFrame:
    """Aggregate entries by customer and order time, setting the timestamps to null where the net count is zero."""
    net_totals = _aggregate_totals(
        _to_summary_rows(entries), col("first_order_at").alias("at")
    )
    order_time = when(col("order_count") != 0, col("at"))
    return net_totals.withColumns(
        {"first_order_at": order_time, "last_order_at": order_time}
    ).drop("at")


def _find_customers_with_retracted_bounds(
    totals: DataFrame, changes: DataFrame
) -> DataFrame:
    """Find customers for whom ``changes`` retracts an order at their first or last order timestamp."""
    retractions = changes.filter(col("order_count") < 0).groupBy("customer_id")
    retractions = retractions.agg(
        *alias_columns(earliest=F.min("first_order_at"), latest=F.max("last_order_at"))
    )
    is_boundary = (col("earliest") == col("first_order_at")) | (
        col("latest") == col("last_order_at")
    )
    return (
        totals.join(retractions, "customer_id")
        .filter(is_boundary)
        .select("customer_id")
    )


def _to_summary_rows(entries: DataFrame) -> DataFrame:
    """Convert each ledger entry to the summary schema."""
    return entries.select(
        "customer_id",
        *alias_columns(
            order_count=col("sign").cast("bigint"),
            total_amount=col("sign") * col("order_total"),
            first_order_at="ordered_at",
            last_order_at="ordered_at",
        ),
    )


def _aggregate_totals(totals: DataFrame, *extra_group_columns: Column) -> DataFrame:
    return totals.groupBy("customer_id", *extra_group_columns).agg(
        *alias_columns(
            order_count=F.sum("order_count"),
            total_amount=F.sum("total_amount"),
            first_order_at=F.min("first_order_at"),
            last_order_at=F.max("last_order_at"),
        )
    )
