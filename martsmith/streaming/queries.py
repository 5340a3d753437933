"""Queries that run each streaming job over stored source tables replayed as incoming files.

Each job stops after every batch and resumes from its checkpoint for the next one. The result is the job's
output table in scratch storage.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, pmod, xxhash64

from martsmith.sources import cafe
from martsmith.sources.formats import CSV, PARQUET
from martsmith.sources.mall import Mall
from martsmith.sources.scratch import create_scratch_store
from martsmith.streaming import cafe_orders, mall_orders
from martsmith.streaming.increments import replay_feeds

# The mall tables have no batch number. Rows are hashed into this many batches regardless of event time, so that
# each batch contains late data and payments arrive both before and after their orders.
MALL_BATCH_COUNT = 3


def orders_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the cafe's deduplicated, parseable order rows and return the day-partitioned table."""
    output_store = create_scratch_store(spark, "stream-ingest")
    for input_dir in replay_feeds(spark, _build_cafe_feed(spark, data_dir), CSV):
        cafe_orders.ingest_orders(
            spark, input_dir, output_store.path
        ).awaitTermination()
    return output_store.read(cafe_orders.ORDERS).select(
        "order_id",
        "batch_no",
        "customer_id",
        "ordered_at",
        "order_day",
        "store_id",
        "subtotal",
        "tax_paid",
        "order_total",
        "coupon_discount",
    )


def customer_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order totals per cafe customer, using the latest version of each corrected order."""
    output_store = create_scratch_store(spark, "stream-summary")
    for input_dir in replay_feeds(spark, _build_cafe_feed(spark, data_dir), CSV):
        cafe_orders.summarize_customers(
            spark, input_dir, output_store.path
        ).awaitTermination()
    return output_store.read(cafe_orders.SUMMARY).drop(cafe_orders.BUCKET)


def hourly_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mall's order counts and sales per hour and status."""
    output_store = create_scratch_store(spark, "stream-hourly")
    for input_dir in replay_feeds(
        spark,
        {"orders": (Mall(spark, data_dir).orders, _assign_batch_by_hash("order_id"))},
        PARQUET,
    ):
        mall_orders.count_hourly_orders(
            spark, input_dir, output_store.path
        ).awaitTermination()
    return output_store.read(mall_orders.HOURLY)


def payment_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return alerts for the mall's completed payments that differ from their order's total."""
    mall = Mall(spark, data_dir)
    output_store = create_scratch_store(spark, "stream-alerts")
    feeds = {
        "orders": (mall.orders, _assign_batch_by_hash("order_id")),
        "payments": (mall.payments, _assign_batch_by_hash("payment_id")),
    }
    for input_dir in replay_feeds(spark, feeds, PARQUET):
        mall_orders.alert_on_payments(
            spark, f"{input_dir}/orders", f"{input_dir}/payments", output_store.path
        ).awaitTermination()
    return output_store.read(mall_orders.ALERTS)


def _build_cafe_feed(
    spark: SparkSession, data_dir: str
) -> dict[str, tuple[DataFrame, Column]]:
    return {
        "orders": (
            cafe.read_archived_table(spark, data_dir, cafe.ORDERS),
            col("batch_no"),
        )
    }


def _assign_batch_by_hash(key: str) -> Column:
    return pmod(xxhash64(key), lit(MALL_BATCH_COUNT))
