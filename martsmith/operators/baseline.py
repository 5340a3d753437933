"""A baseline model for hourly row counts, with a trend and daily and weekly seasonality.

The trend is a daily ``level``: the mean hourly count over a centered three-week window. Count is regressed on
level by least squares for each of the 168 hours of the week, so seasonality can scale with overall volume.
The standard deviation of a count grows with the square root of its mean, so the prediction band does too; its
width is fitted to the training residuals. Hours after the training period use the last training level.

Only ``hourly_counts`` scans the source table. Everything else operates on one row per hour.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    explode,
    floor,
    greatest,
    least,
    lit,
    max_by,
    percentile,
    pmod,
    regr_slope,
    sequence,
    sqrt,
    timestamp_seconds,
    unix_seconds,
    when,
)

from martsmith.functions.times import HOUR, WEEK, floor_time, utc_date
from martsmith.operators.frames import alias_columns, fill_nulls_with_zero
from martsmith.sources.scratch import materialize
from martsmith.sources.tables import Store

TREND_DAYS_EACH_SIDE = 10

# The prediction band aims to cover TARGET_COVERAGE of the training hours. Its mean width is capped at
# MAX_BAND_FACTOR times the RMSE, but it is never narrowed to cover less than MINIMUM_COVERAGE.
TARGET_COVERAGE, MINIMUM_COVERAGE = 0.995, 0.96
MAX_BAND_FACTOR = 8

# Round fitted parameters so that floating-point summation order across tasks cannot affect results.
ROUNDING_DIGITS = 7

_LEVELS = "baseline_levels"
_RHYTHM = "baseline_rhythm"
_SECONDS_PER_HOUR = int(HOUR.total_seconds())


def hourly_counts(
    df: DataFrame, time_column: str, end: datetime, start: datetime | None = None
) -> DataFrame:
    """Return ``row_count`` per UTC hour before ``end``, from ``start`` or the earliest row. Empty hours get 0."""
    filtered_df = df.filter(col(time_column) < end)
    if start:
        filtered_df = filtered_df.filter(col(time_column) >= start)
    counts_df = filtered_df.groupBy(
        floor_time(time_column, HOUR).alias("bucket_start")
    ).agg(count("*").alias("row_count"))

    first_hour_df = counts_df.agg(
        coalesce(floor_time(lit(start), HOUR), F.min("bucket_start")).alias("first")
    )
    epoch_seconds = sequence(
        unix_seconds("first"), lit(int(end.timestamp()) - 1), lit(_SECONDS_PER_HOUR)
    )
    hours_df = first_hour_df.select(explode(epoch_seconds).alias("second")).select(
        timestamp_seconds("second").alias("bucket_start")
    )
    return fill_nulls_with_zero(
        hours_df.join(counts_df, "bucket_start", "left"), "row_count"
    )


@dataclass(frozen=True)
class VolumeBaseline:
    """A fitted baseline: ``levels`` holds the trend per training day, ``rhythm`` the seasonality per hour of week."""

    levels: DataFrame
    rhythm: DataFrame

    @classmethod
    def fit(cls, training_df: DataFrame) -> VolumeBaseline:
        """Fit the baseline to consecutive ``hourly_counts``. Materialize the input, as it is read several times."""
        trend_window = Window.orderBy("day").rowsBetween(
            -TREND_DAYS_EACH_SIDE, TREND_DAYS_EACH_SIDE
        )
        levels_df = (
            training_df.groupBy(utc_date("bucket_start").alias("day"))
            .agg(F.sum("row_count").alias("rows"), count("*").alias("hours"))
            .select(
                "day",
                (
                    F.sum("rows").over(trend_window) / F.sum("hours").over(trend_window)
                ).alias("level"),
            )
        )
        levels_df = materialize(levels_df)
        features_df = _with_level(training_df, levels_df)

        level_varies = F.min("level") < F.max("level")
        slope = when(level_varies, regr_slope("row_count", "level")).otherwise(0.0)
        coefficients_df = features_df.groupBy("hour_of_week").agg(
            *alias_columns(
                slope=F.round(slope, ROUNDING_DIGITS),
                intercept=F.round(
                    avg("row_count") - slope * avg("level"), ROUNDING_DIGITS
                ),
            )
        )
        return cls(
            levels_df,
            coefficients_df.withColumn(
                "band_factor",
                _fit_band_factor(
                    features_df.join(coefficients_df, "hour_of_week")
                ).scalar(),
            ),
        )

    @classmethod
    def load(cls, store: Store) -> VolumeBaseline:
        """Load the most recently saved baseline from the store."""
        seasonality_table = store.table(_RHYTHM)
        levels_table = store.table(_LEVELS)
        snapshot = seasonality_table.find()
        return cls(
            levels_table.read(levels_table.find(snapshot.notes["levels"])),
            seasonality_table.read(snapshot),
        )

    def save(self, store: Store) -> None:
        """Save the baseline. ``rhythm`` references its ``levels`` snapshot, so a partial save has no effect."""
        levels_snapshot = store.table(_LEVELS).replace(self.levels)
        store.table(_RHYTHM).replace(self.rhythm, levels=levels_snapshot.snapshot_id)

    def score(self, hourly_df: DataFrame) -> DataFrame:
        """Add the expected count, its prediction bounds and an anomaly flag for each ``row_count`` outside them.

        Hours of the week not seen in training use the trend level as the expected count, with a default band width.
        """
        joined_df = _with_level(hourly_df, self.levels).join(
            self.rhythm, "hour_of_week", "left"
        )
        fitted_df = joined_df.fillna(
            {"slope": 1.0, "intercept": 0.0, "band_factor": 3.0}
        )
        expected = _expected_count()
        margin = col("band_factor") * _expected_deviation()
        lower = greatest(expected - margin, lit(0.0))
        upper = expected + margin
        return fitted_df.select(
            *hourly_df.columns,
            *alias_columns(
                expected_count=expected,
                lower_bound=lower,
                upper_bound=upper,
                is_anomaly=~col("row_count").between(lower, upper),
            ),
        )


def _with_level(hourly_df: DataFrame, levels_df: DataFrame) -> DataFrame:
    last_level = levels_df.agg(max_by("level", "day")).scalar()
    hour_of_week = pmod(
        floor(unix_seconds("bucket_start") / _SECONDS_PER_HOUR), lit(WEEK // HOUR)
    )
    keyed_df = hourly_df.withColumns(
        {"day": utc_date("bucket_start"), "hour_of_week": hour_of_week}
    )
    return keyed_df.join(levels_df, "day", "left").withColumn(
        "level", coalesce("level", last_level, lit(0.0))
    )


def _expected_count() -> Column:
    return greatest(col("intercept") + col("slope") * col("level"), lit(0.0))


def _expected_deviation() -> Column:
    """Estimate the count's standard deviation. Adding 1 avoids flagging a single row in a low-volume hour."""
    return sqrt(_expected_count() + 1)


def _fit_band_factor(fitted_df: DataFrame) -> DataFrame:
    """Return one row with the prediction band's half-width as a multiple of the expected deviation."""
    residual = col("row_count") - _expected_count()
    coverage_factors = percentile(
        F.abs(residual) / _expected_deviation(), [TARGET_COVERAGE, MINIMUM_COVERAGE]
    )
    factor_cap = (
        MAX_BAND_FACTOR
        * sqrt(avg(residual * residual))
        / (2 * avg(_expected_deviation()))
    )
    return fitted_df.agg(
        F.round(
            greatest(least(coverage_factors[0], factor_cap), coverage_factors[1]),
            ROUNDING_DIGITS,
        )
        + 10**-ROUNDING_DIGITS
    )
