"""Anomaly monitors that compare a table's most recent time buckets with a baseline of preceding buckets.

Each monitor filters its table to the monitoring window at scan time and aggregates by series and bucket.
Later steps process at most one value per series and bucket, regardless of the input row count.

Results have one row per series and detection bucket, with its ``metric_value``, the mean and sample standard
deviation of the training buckets' non-null values, the ``z_score`` and an ``is_anomaly`` flag.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    collect_list,
    count_if,
    explode,
    greatest,
    inline,
    length,
    lit,
    map_from_entries,
    pmod,
    sequence,
    struct,
    timestamp_seconds,
    transform,
    unix_seconds,
    when,
)
from pyspark.sql.types import DateType, NumericType, StringType

from martsmith.functions.numbers import exceeds_threshold, sample_stddev, z_score
from martsmith.functions.text import is_blank
from martsmith.functions.times import (
    DAY,
    HOUR,
    elapsed,
    floor_time,
    utc_date,
    utc_midnight,
)
from martsmith.operators.frames import explode_records, alias_columns

# Maps each column metric to its aggregate function and its default for empty buckets.
COLUMN_METRICS: dict[str, tuple[Callable[[Column], Column], float | None]] = {
    "null_count": (lambda column: count_if(column.isNull()), 0.0),
    "missing_count": (lambda column: count_if(is_blank(column)), 0.0),
    "min_length": (lambda column: F.min(length(column)), None),
    "max_length": (lambda column: F.max(length(column)), None),
    "zero_count": (lambda column: count_if(column == 0), 0.0),
    "negative_count": (lambda column: count_if(column < 0), 0.0),
}
METRICS_BY_TYPE = {
    StringType: ("null_count", "missing_count", "min_length", "max_length"),
    NumericType: ("null_count", "zero_count", "negative_count"),
}


@dataclass(frozen=True)
class MonitoringWindow:
    """The time range a monitor evaluates, divided into half-open UTC buckets.

    The ``detection`` period covers the last complete buckets before ``now``, and ``training`` directly precedes
    it. A bucket is anomalous if it is more than ``sensitivity`` standard deviations from the mean. If ``season``
    is set (e.g. one day), each bucket is compared only with training buckets at the same seasonal offset.
    """

    now: datetime
    bucket: timedelta
    training: timedelta = 14 * DAY
    detection: timedelta = 2 * DAY
    sensitivity: float = 3
    season: timedelta | None = None

    @property
    def end(self) -> datetime:
        return self.now - timedelta(seconds=self.now.timestamp()) % self.bucket

    @property
    def start(self) -> datetime:
        return self.end - self.detection - self.training

    def bucket_starts(self) -> Column:
        """Return an array of all bucket start timestamps."""
        bounds = (
            self.start.timestamp(),
            (self.end - self.bucket).timestamp(),
            self.bucket.total_seconds(),
        )
        return transform(
            sequence(*(lit(int(seconds)) for seconds in bounds)), timestamp_seconds
        )


def volume_metrics(
    df: DataFrame, time_column: str, window: MonitoringWindow, by: Sequence[str] = ()
) -> DataFrame:
    """Monitor row counts per bucket (0 if empty). With ``by``, monitor each series present in the window."""
    counts_df = (
        _assign_buckets(df, time_column, window).groupBy(*by, "bucket_start").count()
    )
    filled_df = _fill_missing_buckets(counts_df, window, by)
    return _score_anomalies(
        filled_df.withColumn("metric_value", coalesce("count", lit(0))), window, by
    )


def column_metrics(
    df: DataFrame,
    time_column: str,
    window: MonitoringWindow,
    exclude: str | None = None,
) -> DataFrame:
    """Monitor nulls, blanks and lengths in string columns, and nulls, zeros and negatives in numeric columns.

    Columns whose full name matches the ``exclude`` regex are skipped. All metrics are computed in one scan.
    """
    monitored_metrics = [
        (field.name, metric)
        for field in df.schema
        if not (exclude and re.fullmatch(exclude, field.name))
        for data_type, metrics in METRICS_BY_TYPE.items()
        if isinstance(field.dataType, data_type)
        for metric in metrics
    ]
    aggregates, records = [], []
    for name, metric in monitored_metrics:
        aggregate, default_value = COLUMN_METRICS[metric]
        aggregates.append(
            aggregate(col(name)).cast("double").alias(f"{metric}_of_{name}")
        )
        value = coalesce(f"{metric}_of_{name}", lit(default_value))
        records.append(
            {
                "column_name": lit(name),
                "metric_name": lit(metric),
                "metric_value": value,
            }
        )
    per_bucket_df = (
        _assign_buckets(df, time_column, window)
        .groupBy("bucket_start")
        .agg(*aggregates)
    )
    metrics_df = _fill_missing_buckets(per_bucket_df, window).select(
        "bucket_start", explode_records(records)
    )
    return _score_anomalies(metrics_df, window, ["column_name", "metric_name"])


def arrival_gaps(
    df: DataFrame, time_column: str, window: MonitoringWindow
) -> DataFrame:
    """Monitor freshness: the seconds since the latest row arrived, as of the end of each bucket.

    Rows from before the window are assigned to its first bucket so that long gaps are measured in full.
    """
    bucket_start = floor_time(greatest(time_column, lit(window.start)), window.bucket)
    latest_df = (
        df.filter(col(time_column) < window.end)
        .groupBy(bucket_start.alias("bucket_start"))
        .agg(F.max(time_column).alias("newest"))
    )
    last_arrival = F.max("newest").over(Window.orderBy("bucket_start"))
    bucket_end = timestamp_seconds(
        unix_seconds("bucket_start") + int(window.bucket.total_seconds())
    )
    gap_seconds = elapsed(last_arrival, bucket_end, timedelta(seconds=1))
    return _score_anomalies(
        _fill_missing_buckets(latest_df, window).withColumn(
            "metric_value", gap_seconds
        ),
        window,
    )


def event_lag(
    df: DataFrame, event_column: str, recorded_column: str, window: MonitoringWindow
) -> DataFrame:
    """Monitor the maximum lag in hours between event time and recorded time, bucketed by recorded time."""
    lag = elapsed(_as_timestamp(df, event_column), recorded_column, HOUR)
    max_lag_df = (
        _assign_buckets(df, recorded_column, window)
        .groupBy("bucket_start")
        .agg(F.max(lag).alias("metric_value"))
    )
    return _score_anomalies(_fill_missing_buckets(max_lag_df, window), window)


def _is_date_column(df: DataFrame, column: str) -> bool:
    return isinstance(df.schema[column].dataType, DateType)


def _as_timestamp(df: DataFrame, column: str) -> Column:
    return utc_midnight(column) if _is_date_column(df, column) else col(column)


def _assign_buckets(df: DataFrame, column: str, window: MonitoringWindow) -> DataFrame:
    """Filter to the window and add ``bucket_start``. Filtering on the raw column allows predicate pushdown."""
    if _is_date_column(df, column):
        df = df.filter(
            col(column).between(utc_date(lit(window.start)), utc_date(lit(window.end)))
        )
    timestamp = _as_timestamp(df, column)
    in_window_df = df.filter((timestamp >= window.start) & (timestamp < window.end))
    return in_window_df.withColumn("bucket_start", floor_time(timestamp, window.bucket))


def _fill_missing_buckets(
    per_bucket_df: DataFrame, window: MonitoringWindow, by: Sequence[str] = ()
) -> DataFrame:
    """Fill each series' missing buckets with null measures so that gaps in the data can be detected."""
    measures = [
        name for name in per_bucket_df.columns if name not in (*by, "bucket_start")
    ]
    measures_by_bucket = map_from_entries(
        collect_list(struct("bucket_start", struct(*measures)))
    )
    return (
        per_bucket_df.groupBy(*by)
        .agg(measures_by_bucket.alias("observed"))
        .withColumn("bucket_start", explode(window.bucket_starts()))
        .select(
            *by, "bucket_start", col("observed")[col("bucket_start")].alias("measures")
        )
        .select(*by, "bucket_start", "measures.*")
    )


def _score_anomalies(
    metrics_df: DataFrame, window: MonitoringWindow, by: Sequence[str] = ()
) -> DataFrame:
    value = col("metric_value").cast("double")
    is_training = col("bucket_start") < window.end - window.detection
    training_value = when(is_training, value)
    phase = pmod(
        unix_seconds("bucket_start"),
        lit(int((window.season or window.bucket).total_seconds())),
    )
    baselines_df = metrics_df.groupBy(*by, phase).agg(
        collect_list(
            when(~is_training, struct("bucket_start", value.alias("metric_value")))
        ).alias("recent"),
        *alias_columns(
            training_mean=avg(training_value),
            training_stddev=sample_stddev(training_value),
        ),
    )
    score = z_score(value, col("training_mean"), col("training_stddev"))
    return baselines_df.select(
        *by, inline("recent"), "training_mean", "training_stddev"
    ).withColumns(
        {"z_score": score, "is_anomaly": exceeds_threshold(score, window.sensitivity)}
    )
