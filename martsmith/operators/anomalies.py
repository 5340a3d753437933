"""Anomaly detection for daily and monthly time series.

Each detector takes the output of ``aggregate_daily``: one row per ``metric_date`` that has data, with its
``daily_value``. Aggregating first avoids running window functions over the large source table.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, month, stddev_samp, when, year

from martsmith.functions.labels import first_matching_label
from martsmith.functions.numbers import (
    exact_mean,
    exceeds_threshold,
    sample_stddev,
    z_score,
)
from martsmith.functions.times import day_of_week
from martsmith.operators.frames import alias_columns
from martsmith.operators.series import moving_average, previous_value

DROP = "VOLUME_DROP"
SPIKE = "VOLUME_SPIKE"
NORMAL = "NORMAL"


def aggregate_daily(
    df: DataFrame, date_column: Column | str, agg_expr: Column
) -> DataFrame:
    """Aggregate rows into one ``daily_value`` per ``metric_date``."""
    return df.groupBy(*alias_columns(metric_date=date_column)).agg(
        agg_expr.alias("daily_value")
    )


def detect_sudden_changes(daily_df: DataFrame, threshold_pct: float = 50) -> DataFrame:
    """Return dates whose value changed by more than ``threshold_pct`` percent from a positive previous value."""
    previous = col("previous_day_value")
    scaled_change = F.abs(col("daily_value") - previous) * 100
    return (
        daily_df.withColumn(
            "previous_day_value", previous_value("daily_value", "metric_date")
        )
        .filter((previous > 0) & (scaled_change > previous * threshold_pct))
        .withColumn("percent_change", scaled_change.cast("double") / previous)
    )


def detect_weekday_outliers(daily_df: DataFrame, z_threshold: float = 2) -> DataFrame:
    """Return dates whose value is more than ``z_threshold`` standard deviations from the mean for that weekday."""
    value = col("daily_value")
    weekday_window = Window.partitionBy("day_of_week")
    weekday_mean = avg(value).over(weekday_window)
    abs_z_score = F.abs(
        z_score(value, weekday_mean, stddev_samp(value).over(weekday_window))
    )
    return (
        daily_df.select(
            "metric_date", day_of_week("metric_date").alias("day_of_week"), value
        )
        .withColumns({"expected_value": weekday_mean, "z_score": abs_z_score})
        .filter(exceeds_threshold(col("z_score"), z_threshold))
    )


def compare_to_trailing_mean(
    daily_df: DataFrame, days: int = 6, factor: float = 2
) -> DataFrame:
    """Label each date as a drop, a spike or normal relative to the mean of the previous ``days`` dates.

    A drop is below the mean divided by ``factor``; a spike is above the mean multiplied by ``factor``.
    """
    value = col("daily_value")
    trailing_mean = col("trailing_mean")
    status = first_matching_label(
        {DROP: value * factor < trailing_mean, SPIKE: value > trailing_mean * factor},
        NORMAL,
    )
    trailing_mean_expr = moving_average(
        "daily_value", "metric_date", days, include_current=False
    )
    return daily_df.withColumn("trailing_mean", trailing_mean_expr).withColumn(
        "anomaly_status", status
    )


def compare_to_same_month(daily_df: DataFrame, as_of: date) -> DataFrame:
    """Return one row with the total for the month of ``as_of`` and its z-score against that month in other years."""
    month_totals_df = (
        daily_df.filter(month("metric_date") == as_of.month)
        .groupBy(year("metric_date").alias("year"))
        .agg(F.sum("daily_value").alias("total"))
    )
    other_year_total = when(col("year") != as_of.year, col("total"))
    stats_df = month_totals_df.agg(
        *alias_columns(
            current_value=F.max(when(col("year") == as_of.year, col("total"))),
            history_months=count(other_year_total),
            history_mean=exact_mean(other_year_total),
            history_stddev=sample_stddev(other_year_total),
        )
    )
    return stats_df.withColumn(
        "z_score",
        z_score(col("current_value"), col("history_mean"), col("history_stddev")),
    )
