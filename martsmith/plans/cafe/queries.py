"""Entry points that run the cafe models and jobs on a Parquet archive of the exports.

Queries that run a job give it scratch space for its files and tables, and return the output it stored there.
Recurring jobs replay the archive's batches in order.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from martsmith.functions.times import HOUR
from martsmith.operators.frames import create_literal_df, alias_columns, union_all
from martsmith.plans.cafe import builds, ingest, loading, marts, refresh
from martsmith.plans.cafe.data_tests import run_data_tests, misfiled_skus
from martsmith.plans.clock import DEFAULT_NOW
from martsmith.sources import cafe
from martsmith.sources.cafe import ORDER_ITEMS, ORDERS, PRODUCTS, CafeTables
from martsmith.sources.scratch import (
    materialize,
    create_scratch_folder,
    create_scratch_store,
)

FIRST_RUN_AT = datetime(2024, 12, 31, tzinfo=timezone.utc)
LAST_RUN_AT = datetime(2024, 12, 31, 23, tzinfo=timezone.utc)

_RUN_REPORT_SCHEMA = """
    batch_no int, run_at timestamp, order_count bigint, item_count bigint, revenue bigint,
    customer_count bigint, returning_customers bigint"""
_BUILD_REPORT_SCHEMA = """
    batch_no int, location_id string, order_count bigint, revenue bigint, food_orders bigint,
    drink_orders bigint, known_customers bigint"""


def source_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export all four tables to CSV and load them; return the loaded orders."""
    return loading.load_sources(
        spark,
        cafe.export_archive(spark, data_dir),
        create_scratch_folder(spark, "cafe-load"),
    )


def raw_ingest(
    spark: SparkSession, data_dir: str, run_at: datetime = LAST_RUN_AT
) -> DataFrame:
    """Ingest the archive with load timestamps, shifted to the run date; return the orders from the landing files."""
    orders = ingest.ingest_shifted(
        spark, data_dir, create_scratch_folder(spark, "cafe-landing"), run_at
    )
    return orders.drop("coupon_discount", "batch_no")


def order_item_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the starter order mart."""
    staged = _load_staged_tables(spark, data_dir, ORDERS, ORDER_ITEMS)
    return marts.build_starter_orders(
        marts.convert_cents_to_units(staged[ORDERS]), staged[ORDER_ITEMS]
    )


def orders_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the tested order mart."""
    staged = _load_staged_tables(spark, data_dir, ORDERS, ORDER_ITEMS, PRODUCTS)
    return marts.orders_mart(staged[ORDERS], staged[ORDER_ITEMS], staged[PRODUCTS])


def source_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the failure count and status of each cafe data test."""
    return run_data_tests(cafe.read_archived_tables(spark, data_dir))


def code_prefixes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return products whose SKU prefix does not match their type, with the number of affected order lines."""
    staged = _load_staged_tables(spark, data_dir, ORDER_ITEMS, PRODUCTS)
    return misfiled_skus(staged[PRODUCTS], staged[ORDER_ITEMS])


def starter_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the starter build on CSV exports; return its customer mart."""
    export_dir = cafe.export_archive(spark, data_dir, builds.STARTER_SOURCES)
    return builds.build_starter(
        spark, export_dir, create_scratch_folder(spark, "cafe-starter")
    )


def tested_build(
    spark: SparkSession, data_dir: str, run_at: datetime = DEFAULT_NOW
) -> DataFrame:
    """Run the tested build on CSV exports; return its customer mart."""
    export_dir = cafe.export_archive(spark, data_dir)
    return builds.build_tested(
        spark, export_dir, create_scratch_folder(spark, "cafe-tested"), run_at
    )


def scheduled_refresh(
    spark: SparkSession, data_dir: str, first_run_at: datetime = FIRST_RUN_AT
) -> DataFrame:
    """Run one refresh per batch at hourly intervals; return one row of published totals per run.

    To exercise recovery, the last run has a failure injected between its two marts and must succeed on retry.
    """
    raw = cafe.read_archived_tables(spark, data_dir)
    output = create_scratch_store(spark, "cafe-scheduled")
    schedule = _schedule_hourly_runs(cafe.list_batch_numbers(raw[ORDERS]), first_run_at)
    reports = [create_literal_df(spark, [], _RUN_REPORT_SCHEMA)]
    for batch_no, run_at in schedule.items():
        inject_failure = _fail_once_before(
            ["customer mart"] if batch_no == max(schedule) else []
        )
        run = refresh.refresh(
            cafe.filter_up_to_batch(raw, batch_no),
            output,
            run_at,
            on_step=inject_failure,
        )
        totals = materialize(
            refresh.summarize_build(*builds.read_marts(output, run.build))
        )
        reports.append(
            totals.select(
                *alias_columns(batch_no=lit(batch_no), run_at=lit(run_at)), "*"
            )
        )
    return union_all(reports)


def refresh_on_arrival(
    spark: SparkSession, data_dir: str, first_run_at: datetime = FIRST_RUN_AT
) -> DataFrame:
    """Ingest transactions on every batch and master data on odd batches; return totals per build and location."""
    raw = cafe.read_archived_tables(spark, data_dir)
    output = create_scratch_store(spark, "cafe-on-arrival")
    reports = [create_literal_df(spark, [], _BUILD_REPORT_SCHEMA)]
    for batch_no, run_at in _schedule_hourly_runs(
        cafe.list_batch_numbers(raw[ORDERS]), first_run_at
    ).items():
        source_tables = cafe.filter_up_to_batch(raw, batch_no)
        refresh.ingest_transactions(source_tables, output, run_at)
        if batch_no % 2:
            refresh.ingest_master_data(source_tables, output, run_at)
        if commit := refresh.build_if_all_arrived(output, run_at):
            totals = materialize(
                refresh.summarize_by_location(*builds.read_marts(output, commit))
            )
            reports.append(totals.withColumn("batch_no", lit(batch_no)))
    return union_all(reports)


def _load_staged_tables(spark: SparkSession, data_dir: str, *names: str) -> CafeTables:
    return marts.stage(loading.load(cafe.read_archived_tables(spark, data_dir, names)))


def _schedule_hourly_runs(
    batch_numbers: Iterable[int], start: datetime
) -> Mapping[int, datetime]:
    return {
        batch_no: start + index * HOUR for index, batch_no in enumerate(batch_numbers)
    }


def _fail_once_before(steps: Iterable[str]) -> Callable[[str], None]:
    pending = set(steps)

    def on_step(step: str) -> None:
        if step in pending:
            pending.remove(step)
            raise InterruptedError(f"recovery drill: stopped before the {step}")

    return on_step
