"""Window functions over a daily time series.

The input is already aggregated to one row per date. Its size is bounded by the date range rather than the
data volume, so these windows can safely run in a single partition.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, date_add, lag, lit, try_divide


def date_range(
    spark: SparkSession, start_date: date, end_date: date, output_column: str
) -> DataFrame:
    """Return one row per day from ``start_date`` to ``end_date``, inclusive."""
    offsets_df = spark.range(max((end_date - start_date).days + 1, 0), numPartitions=1)
    return offsets_df.select(
        date_add(lit(start_date), col("id").cast("int")).alias(output_column)
    )


def previous_value(value_column: str, date_column: str) -> Column:
    """Return the value for the previous date present in the series, regardless of gaps."""
    return lag(value_column).over(Window.orderBy(date_column))


def running_total(value_column: str, date_column: str) -> Column:
    """Return the cumulative sum up to and including each date."""
    return F.sum(value_column).over(Window.orderBy(date_column))


def moving_average(
    value_column: str, date_column: str, window_size: int, include_current: bool = True
) -> Column:
    """Return the mean of the trailing ``window_size`` rows, or of fewer rows at the start of the series."""
    frame_end = 0 if include_current else -1
    window = Window.orderBy(date_column).rowsBetween(
        frame_end - window_size + 1, frame_end
    )
    return try_divide(
        F.sum(value_column).over(window).cast("double"),
        count(value_column).over(window),
    )
