"""Anomaly detection for the mall's orders. All orders are included, regardless of status or amount."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, lit, when

from martsmith.functions.labels import first_matching_label
from martsmith.functions.numbers import (
    MONEY_TOTAL_TYPE,
    exceeds_threshold,
    money_sum,
    percentage,
)
from martsmith.functions.times import DAY, utc_hour, subtract_years
from martsmith.operators import anomalies
from martsmith.operators.baseline import VolumeBaseline, hourly_counts
from martsmith.operators.frames import alias_columns, fill_nulls_with_zero
from martsmith.sources.scratch import materialize
from martsmith.sources.tables import Store

# Night hours (UTC, inclusive), and the percentage of night orders above which automated buying is suspected.
NIGHT_HOURS = (2, 6)
NIGHT_SHARE_LIMIT = 10

SEASONAL_YEARS = 2
SEASONAL_THRESHOLD = 3

# Exclude the most recent days from training so the baseline is not fitted to the anomalies it should detect.
HOLDOUT_PERIOD = 2 * DAY


def count_daily_orders(orders: DataFrame) -> DataFrame:
    """Count orders per order date."""
    return anomalies.aggregate_daily(orders, "order_date", count("*"))


def daily_value_changes(orders: DataFrame) -> DataFrame:
    """Detect days whose total order value changed by more than 50% from the previous day with orders."""
    return anomalies.detect_sudden_changes(
        anomalies.aggregate_daily(orders, "order_date", money_sum("total_amount"))
    )


def weekday_volume(orders: DataFrame) -> DataFrame:
    """Detect days whose order count is an outlier for that day of the week."""
    return anomalies.detect_weekday_outliers(count_daily_orders(orders))


def trailing_volume(orders: DataFrame) -> DataFrame:
    """Classify each day's order count as a drop, spike or normal against the mean of the previous six days with orders."""
    classified = anomalies.compare_to_trailing_mean(count_daily_orders(orders), days=6)
    return classified.withColumnsRenamed(
        {"daily_value": "daily_count", "trailing_mean": "avg_previous_6_days"}
    )


def night_share(orders: DataFrame) -> DataFrame:
    """Return a one-row summary of night orders, flagged as an anomaly if their share exceeds the limit."""
    is_night_order = utc_hour("created_at").between(*NIGHT_HOURS)
    night_count = count_if(is_night_order)
    total_count = count("*")
    summary = orders.agg(
        *alias_columns(
            night_order_count=night_count,
            night_total_sales=money_sum(when(is_night_order, col("total_amount"))),
            total_order_count=total_count,
            night_order_percentage=percentage(night_count, total_count).cast(
                "decimal(5,2)"
            ),
            anomaly_status=when(
                night_count * 100 > total_count * NIGHT_SHARE_LIMIT, "ANOMALY_DETECTED"
            ).otherwise("NORMAL"),
        )
    )
    return fill_nulls_with_zero(summary, "night_total_sales")


def month_against_past_years(orders: DataFrame, as_of: date) -> DataFrame:
    """Return one row comparing this month's sales to the same month in the last two years, including partial months."""
    recent_orders = orders.filter(
        col("order_date") >= subtract_years(as_of, SEASONAL_YEARS)
    )
    daily_sales = anomalies.aggregate_daily(
        recent_orders, "order_date", money_sum("total_amount")
    )
    z_score = col("z_score")
    direction = first_matching_label(
        {"unusually_high_sales": z_score > 0}, "unusually_low_sales"
    )
    return anomalies.compare_to_same_month(daily_sales, as_of).select(
        *alias_columns(
            current_month=lit(as_of.month),
            current_sales=col("current_value").cast(MONEY_TOTAL_TYPE),
        ),
        "history_months",
        *alias_columns(
            avg_monthly_sales="history_mean", stddev_monthly_sales="history_stddev"
        ),
        z_score,
        when(exceeds_threshold(z_score, SEASONAL_THRESHOLD), direction).alias(
            "anomaly_type"
        ),
    )


def fit_hourly_volume_baseline(
    orders: DataFrame, baseline_store: Store, now: datetime
) -> DataFrame:
    """Fit and save a baseline of hourly order counts, then reload it and score every hour up to ``now``."""
    counts = hourly_counts(orders, "created_at", end=now)
    hourly_volume = materialize(
        counts.withColumn("is_training", col("bucket_start") < now - HOLDOUT_PERIOD)
    )
    VolumeBaseline.fit(hourly_volume.filter("is_training")).save(baseline_store)
    return (
        VolumeBaseline.load(baseline_store)
        .score(hourly_volume)
        .withColumnRenamed("row_count", "order_count")
    )


def score_new_hours(
    orders: DataFrame, baseline_store: Store, start: datetime, end: datetime
) -> DataFrame:
    """Score the hours from ``start`` up to ``end`` against the saved baseline, reading only orders in that range."""
    hourly_volume = hourly_counts(orders, "created_at", end, start)
    return (
        VolumeBaseline.load(baseline_store)
        .score(hourly_volume)
        .withColumnRenamed("row_count", "order_count")
    )
