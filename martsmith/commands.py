"""CLI commands, defined as functions that take a Spark session, directory paths and scalar options.

Most jobs already have such a signature and are registered directly. The functions here wrap the rest, opening
their sources and tables from the given paths.
"""

from __future__ import annotations

import inspect
import json
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from martsmith.catalog import discover_queries
from martsmith.errors import MartsmithError
from martsmith.operators.differences import compare_tables
from martsmith.operators.frames import create_literal_df
from martsmith.operators.semantic import Request
from martsmith.operators.suites import FAIL, WARN
from martsmith.plans.cafe import builds, ingest, refresh
from martsmith.plans.cafe import loading as cafe_loading
from martsmith.plans.clock import end_of_day
from martsmith.plans.lake import customers, orders, rfm
from martsmith.plans.mall import loading as mall_loading
from martsmith.plans.mall import (
    inventory,
    order_changes,
    source_changes,
    timeline,
    warehouse,
)
from martsmith.plans.metrics.declarations import create_metrics_layer
from martsmith.plans.metrics.star import build_star
from martsmith.plans.monitoring.orders import (
    fit_hourly_volume_baseline,
    score_new_hours,
)
from martsmith.plans.quality import gated_build
from martsmith.plans.quality.build import build_quality
from martsmith.plans.quality.column_suite import run_column_suite
from martsmith.plans.quality.drift import declared_schemas, detect_drift
from martsmith.sources import cafe
from martsmith.sources.mall import Mall
from martsmith.sources.tables import Store, Table
from martsmith.streaming import cafe_orders, mall_orders


def refresh_cafe(
    spark: SparkSession, input_dir: str, output_dir: str, run_at: datetime
) -> DataFrame:
    """Run a scheduled refresh of the cafe marts from CSV exports and show the published totals."""
    store = Store(spark, output_dir)
    run = refresh.refresh(cafe.read_exports(spark, input_dir), store, run_at)
    return refresh.summarize_build(*builds.read_marts(store, run.build))


def ingest_cafe_transactions(
    spark: SparkSession, input_dir: str, output_dir: str, run_at: datetime
) -> None:
    """Ingest a batch of cafe orders and order lines."""
    raw_tables = cafe.read_exports(spark, input_dir, refresh.TRANSACTIONS)
    refresh.ingest_transactions(raw_tables, Store(spark, output_dir), run_at)


def ingest_cafe_master_data(
    spark: SparkSession, input_dir: str, output_dir: str, run_at: datetime
) -> None:
    """Ingest a batch of cafe customer and menu data."""
    raw_tables = cafe.read_exports(spark, input_dir, refresh.MASTER_DATA)
    refresh.ingest_master_data(raw_tables, Store(spark, output_dir), run_at)


def build_cafe_on_arrival(
    spark: SparkSession, output_dir: str, now: datetime
) -> DataFrame | None:
    """Rebuild the cafe marts if all four sources have arrived since the last build."""
    store = Store(spark, output_dir)
    build = refresh.build_if_all_arrived(store, now)
    return (
        refresh.summarize_by_location(*builds.read_marts(store, build))
        if build
        else None
    )


def merge_customers(
    spark: SparkSession,
    exports_dir: str,
    order_table_dir: str,
    table_dir: str,
    batch_no: int,
    erase: bool = False,
) -> DataFrame:
    """Merge a customer batch into the summary table and show the commit history."""
    summary_table = Table(spark, table_dir)
    exports = cafe.read_exports(spark, exports_dir, [cafe.CUSTOMERS])
    orders_df = orders.get_order_table(spark, order_table_dir).read()
    customers.merge_customer_batch(
        summary_table, exports[cafe.CUSTOMERS], orders_df, batch_no, erase
    )
    return customers.commit_history(summary_table)


def snapshot_mall(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    as_of: date,
    extracted_at: datetime | None = None,
) -> None:
    """Apply one extract, or all new extracts, to the customer, product and stock history tables."""
    mall = Mall(spark, input_dir)
    store = Store(spark, output_dir)
    warehouse.snapshot_customers(mall, store, as_of, extracted_at)
    warehouse.snapshot_products(mall, store, extracted_at)
    inventory.snapshot_stock(mall, store, extracted_at)


def change_sources(
    spark: SparkSession, tables_dir: str, batch_dir: str, now: datetime
) -> DataFrame:
    """Apply a change batch in the mall source layout to the stored tables and show counts by action."""
    store = Store(spark, tables_dir)
    batch = Mall(spark, batch_dir)
    report_df = source_changes.apply_source_changes(store, batch.current, now)
    return (
        report_df.groupBy("table_name", "action")
        .count()
        .orderBy("table_name", "action")
    )


def check_warehouse_nulls(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Check the required columns of a stored warehouse for nulls, sorted by descending failure count."""
    return warehouse.build_null_report(spark, Store(spark, warehouse_dir).read).orderBy(
        "failures", ascending=False
    )


def change_orders(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    updates_dir: str,
    inserts_dir: str,
) -> None:
    """Apply Parquet batches of updates and inserts to the orders table, initializing it from the source if needed."""
    mall = Mall(spark, input_dir)
    store = Store(spark, output_dir)
    if store.table(order_changes.ORDERS).head() is None:
        order_changes.create_order_table(store, mall.orders)
    updates_df = spark.read.parquet(updates_dir)
    inserts_df = spark.read.parquet(inserts_dir)
    order_changes.apply_order_changes(store, updates_df, inserts_df, mall.customers)


def check_columns(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    now: datetime,
    strict: bool = False,
) -> DataFrame:
    """Run the declared column tests; with --strict, unknown order statuses fail instead of warning."""
    return run_column_suite(
        Mall(spark, input_dir), Store(spark, output_dir), now, FAIL if strict else WARN
    )


def check_drift(
    spark: SparkSession, input_dir: str, output_dir: str, against_declared: bool = False
) -> DataFrame:
    """Detect source schema drift against the previous run or the declared schemas."""
    baseline = declared_schemas() if against_declared else None
    return detect_drift(Mall(spark, input_dir), Store(spark, output_dir), baseline)


def build_gated(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    as_of: date,
    retry: bool = False,
    repair: bool = False,
) -> DataFrame:
    """Build the summary marts whose sources pass their tests and show all build attempts."""
    read_source = Mall(spark, input_dir).current
    store = Store(spark, output_dir)
    gated_build.attempt_build(
        gated_build.with_source_repairs(read_source) if repair else read_source,
        store,
        as_of,
        retry,
    )
    return store.read(gated_build.ATTEMPTS_TABLE).orderBy("attempt", "node")


def learn_volume(
    spark: SparkSession, input_dir: str, output_dir: str, now: datetime
) -> DataFrame:
    """Fit and save the hourly order volume baseline and show the anomalous hours, newest first."""
    scored_df = fit_hourly_volume_baseline(
        Mall(spark, input_dir).orders, Store(spark, output_dir), now
    )
    return scored_df.filter("is_anomaly").orderBy("bucket_start", ascending=False)


def score_volume(
    spark: SparkSession, input_dir: str, output_dir: str, start: datetime, end: datetime
) -> DataFrame:
    """Score a range of hours against the saved baseline."""
    return score_new_hours(
        Mall(spark, input_dir).orders, Store(spark, output_dir), start, end
    ).orderBy("bucket_start")


def ask_metrics(spark: SparkSession, star_dir: str, request: str) -> DataFrame:
    """Query a stored star schema with a request such as '{"metrics": ["revenue"], "grain": "month"}'."""
    return create_metrics_layer(Store(spark, star_dir).read).query(
        Request.from_json(request)
    )


def run_query(
    spark: SparkSession,
    name: str,
    input_dir: str,
    as_of: date | None = None,
    table_dir: str | None = None,
) -> DataFrame:
    """Run a ready-made query such as mall.daily_sales; with --table-dir, publish its result there."""
    query = discover_queries().get(name)
    if query is None:
        raise MartsmithError(
            f"there is no query {name!r}; the command 'queries' lists them"
        )
    time_options = {"as_of": as_of, "now": end_of_day(as_of)} if as_of else {}
    query_params = inspect.signature(query).parameters
    result_df = query(
        spark,
        input_dir,
        **{
            option: value
            for option, value in time_options.items()
            if option in query_params
        },
    )
    if table_dir is None:
        return result_df
    table = Table(spark, table_dir)
    return table.read(table.replace(result_df))


def run_sql(spark: SparkSession, store_dir: str, statement: str) -> DataFrame:
    """Run Spark SQL against the tables in a job's output directory."""
    Store(spark, store_dir).create_views()
    return spark.sql(statement)


def read_table(
    spark: SparkSession,
    table_dir: str,
    version: int | None = None,
    as_of: datetime | None = None,
) -> DataFrame:
    """Show the latest version of a stored table, or time travel to a given version or timestamp."""
    table = Table(spark, table_dir)
    return table.read(table.find(version, as_of))


def compare_stored(
    spark: SparkSession, old_dir: str, new_dir: str, key: str
) -> DataFrame:
    """Compare two Parquet directories on one or more comma-separated key columns and show one row per column."""
    return compare_tables(
        spark.read.parquet(old_dir), spark.read.parquet(new_dir), key.split(",")
    )


def table_history(spark: SparkSession, table_dir: str) -> DataFrame:
    """List a stored table's commits."""
    commits = [
        (
            commit.version,
            commit.committed_at,
            commit.operation,
            commit.rows_written,
            json.dumps(commit.notes),
        )
        for commit in Table(spark, table_dir).commits()
    ]
    schema = "version int, committed_at timestamp, operation string, rows_written bigint, notes string"
    return create_literal_df(spark, commits, schema)


COMMANDS = {
    "cafe-load": cafe_loading.load_sources,
    "cafe-load-escaped": cafe_loading.load_escaped_sources,
    "cafe-ingest-shifted": ingest.ingest_shifted,
    "cafe-build-starter": builds.build_starter,
    "cafe-build-tested": builds.build_tested,
    "cafe-refresh": refresh_cafe,
    "cafe-ingest-transactions": ingest_cafe_transactions,
    "cafe-ingest-master-data": ingest_cafe_master_data,
    "cafe-build-on-arrival": build_cafe_on_arrival,
    "lake-append-orders": orders.append_orders,
    "lake-merge-customers": merge_customers,
    "lake-score-customers": rfm.score_customers,
    "mall-load": mall_loading.load_sources,
    "mall-snapshot": snapshot_mall,
    "mall-build-warehouse": warehouse.build_warehouse,
    "mall-change-orders": change_orders,
    "mall-change-sources": change_sources,
    "mall-check-nulls": check_warehouse_nulls,
    "mall-timeline": timeline.look_up_timeline,
    "quality-build": build_quality,
    "quality-build-gated": build_gated,
    "quality-check-columns": check_columns,
    "quality-check-drift": check_drift,
    "volume-learn": learn_volume,
    "volume-score": score_volume,
    "metrics-build": build_star,
    "metrics-ask": ask_metrics,
    "stream-cafe-orders": cafe_orders.ingest_orders,
    "stream-cafe-summary": cafe_orders.summarize_customers,
    "stream-hourly-orders": mall_orders.count_hourly_orders,
    "stream-payment-alerts": mall_orders.alert_on_payments,
    "query": run_query,
    "sql": run_sql,
    "table-read": read_table,
    "table-compare": compare_stored,
    "table-history": table_history,
}
