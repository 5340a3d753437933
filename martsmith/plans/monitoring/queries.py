"""Entry points for running each monitor and report against a directory of mall source tables."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from martsmith.plans.clock import DEFAULT_AS_OF, DEFAULT_NOW
from martsmith.plans.monitoring import orders, reports, sources
from martsmith.sources.mall import Mall
from martsmith.sources.scratch import create_scratch_store


def source_freshness(
    spark: SparkSession, data_dir: str, now: datetime = DEFAULT_NOW
) -> DataFrame:
    """Check each source's freshness against its warning and error thresholds."""
    return sources.source_freshness(Mall(spark, data_dir), now)


def daily_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return days on which order value rose or fell by more than 50%."""
    return orders.daily_value_changes(Mall(spark, data_dir).orders)


def weekday_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return days whose order count is an outlier for that day of the week."""
    return orders.weekday_volume(Mall(spark, data_dir).orders)


def trailing_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each day's order count with the previous six days that had orders."""
    return orders.trailing_volume(Mall(spark, data_dir).orders)


def night_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the share of orders placed at night."""
    return orders.night_share(Mall(spark, data_dir).orders)


def month_seasonal(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Compare the current month's sales with the same month in prior years."""
    return orders.month_against_past_years(Mall(spark, data_dir).orders, as_of)


def anomaly_report(
    spark: SparkSession, data_dir: str, now: datetime = DEFAULT_NOW
) -> DataFrame:
    """Build a combined report of all order anomalies, with severity levels."""
    return reports.anomaly_report(Mall(spark, data_dir).orders, now)


def operations_report(
    spark: SparkSession, data_dir: str, now: datetime = DEFAULT_NOW
) -> DataFrame:
    """Build the daily report of operational issues, with severity levels."""
    return reports.operations_report(Mall(spark, data_dir), now)


def volume(
    spark: SparkSession, data_dir: str, now: datetime = DEFAULT_NOW
) -> DataFrame:
    """Compare recent customer, product and payment row counts with their training periods."""
    return sources.monitor_volume(Mall(spark, data_dir), now)


def seasonal_volume(
    spark: SparkSession, data_dir: str, now: datetime = DEFAULT_NOW
) -> DataFrame:
    """Compare the last day's hourly order counts with the same hours over the previous week."""
    return sources.monitor_seasonal_order_volume(Mall(spark, data_dir).orders, now)


def dimension_volume(
    spark: SparkSession, data_dir: str, now: datetime = DEFAULT_NOW
) -> DataFrame:
    """Compare recent row counts per status and payment method with each group's history."""
    return sources.monitor_volume_by_status(Mall(spark, data_dir), now)


def column_metrics(
    spark: SparkSession, data_dir: str, now: datetime = DEFAULT_NOW
) -> DataFrame:
    """Compare recent column metrics (nulls, blanks, lengths, zeros, negatives) with the training period."""
    return sources.monitor_column_metrics(Mall(spark, data_dir), now)


def arrival_gaps(
    spark: SparkSession, data_dir: str, now: datetime = DEFAULT_NOW
) -> DataFrame:
    """Measure the time since the last new order and last new customer at the end of each recent hour."""
    return sources.monitor_arrival_gaps(Mall(spark, data_dir), now)


def event_lag(
    spark: SparkSession, data_dir: str, now: datetime = DEFAULT_NOW
) -> DataFrame:
    """Measure the payment booking lag for each recent hour."""
    return sources.monitor_payment_booking_lag(Mall(spark, data_dir).payments, now)


def volume_baseline(
    spark: SparkSession, data_dir: str, now: datetime = DEFAULT_NOW
) -> DataFrame:
    """Compare hourly order counts with a fitted baseline and its expected range."""
    return orders.fit_hourly_volume_baseline(
        Mall(spark, data_dir).orders,
        create_scratch_store(spark, "volume-baseline"),
        now,
    )
