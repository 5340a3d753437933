"""Tests for monitors on time series with known anomalies, using monitoring windows that differ from the mall's."""

from __future__ import annotations

from datetime import timedelta

from martsmith.functions.times import DAY, HOUR
from martsmith.operators import monitors
from martsmith.operators.freshness import FreshnessThresholds
from martsmith.operators.monitors import MonitoringWindow
from tests.comparison import collect_sorted_rows, utc, collect_values

NOW = utc("2024-03-10")


def test_empty_bucket_is_anomalous_and_incomplete_bucket_is_skipped(frame):
    df = frame(
        "at timestamp",
        *(NOW - days * DAY for days in range(2, 12) for _ in range(10 + days % 2)),
        NOW,
    )
    scored = monitors.volume_metrics(
        df, "at", MonitoringWindow(NOW + 5 * HOUR, DAY, training=8 * DAY)
    )
    assert collect_sorted_rows(
        scored, "bucket_start", "metric_value", "is_anomaly"
    ) == [
        (NOW - 2 * DAY, 10, False),
        (NOW - DAY, 0, True),
    ]


def test_seasonality_distinguishes_daily_peak_from_off_peak_spike(frame):
    def make_events(days_ago: int, hour: int, count: int) -> list:
        return [NOW - days_ago * DAY + hour * HOUR] * count

    baseline = [
        ts
        for days in range(1, 9)
        for ts in make_events(days, 12, 20 + days % 2) + make_events(days, 3, days % 2)
    ]
    df = frame("at timestamp", *baseline, *make_events(1, 3, 8))

    def get_anomalous_hours(season: timedelta | None) -> list[int]:
        scored = monitors.volume_metrics(
            df,
            "at",
            MonitoringWindow(NOW, HOUR, training=7 * DAY, detection=DAY, season=season),
        )
        return [
            start.hour
            for start in collect_values(scored.filter("is_anomaly"), "bucket_start")
        ]

    assert (get_anomalous_hours(season=None), get_anomalous_hours(season=DAY)) == (
        [12],
        [3],
    )


def test_column_metrics_depend_on_data_type_and_skip_excluded_columns(frame):
    df = frame(
        "at timestamp, row_id int, name string, n double, flag boolean",
        (NOW - HOUR, 0, " ", -1.0, True),
    )
    scored = monitors.column_metrics(
        df, "at", MonitoringWindow(NOW, DAY, detection=DAY), exclude=".*_id"
    )
    assert collect_sorted_rows(
        scored, "column_name", "metric_name", "metric_value"
    ) == [
        ("n", "negative_count", 1),
        ("n", "null_count", 0),
        ("n", "zero_count", 0),
        ("name", "max_length", 1),
        ("name", "min_length", 1),
        ("name", "missing_count", 1),
        ("name", "null_count", 0),
    ]


def test_arrival_gap_is_measured_from_last_event_before_window(frame):
    df = frame("at timestamp", NOW - 100 * DAY, NOW - HOUR)
    gaps = monitors.arrival_gaps(
        df, "at", MonitoringWindow(NOW, HOUR, training=DAY, detection=2 * HOUR)
    )
    assert collect_sorted_rows(gaps, "bucket_start", "metric_value") == [
        (NOW - 2 * HOUR, (100 * DAY - HOUR).total_seconds()),
        (NOW - HOUR, 3600),
    ]


def test_freshness_thresholds_trigger_only_when_exceeded(frame):
    thresholds = FreshnessThresholds(warn_after=2, error_after=4)
    for hours, status in {
        -1: "pass",
        2: "pass",
        2.01: "warn",
        4: "warn",
        4.01: "error",
    }.items():
        loaded_at = NOW - hours * HOUR
        assert thresholds.status(loaded_at, NOW) == status
        assert collect_values(
            thresholds.measure(frame("at timestamp", loaded_at), "at", NOW), "status"
        ) == [status]
