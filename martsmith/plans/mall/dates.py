"""Mall date dimension, with Japanese labels and a fiscal year that starts in April.

Every attribute is derived from the date, so marts compute the ones they need instead of joining the
dimension. Checking that a date is in the dimension is a range filter that can be pushed down to the scan.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    add_months,
    col,
    concat,
    dayofmonth,
    dayofyear,
    last_day,
    lit,
    month,
    quarter,
    weekofyear,
    when,
    year,
)

from martsmith.functions.times import day_of_week, is_weekend
from martsmith.operators.series import date_range

FIRST_DAY = date(2020, 1, 1)
LAST_DAY = date(2030, 12, 30)
FISCAL_YEAR_START_MONTH = 4

# Day names starting from Sunday, followed by the weekend and weekday labels.
DAY_NAMES = ["日曜日", "月曜日", "火曜日", "水曜日", "木曜日", "金曜日", "土曜日"]
WEEKEND, WEEKDAY = "休日", "平日"


def in_calendar(date_column: str) -> Column:
    """Return a predicate that is true for dates within the date dimension's range."""
    return col(date_column).between(FIRST_DAY, LAST_DAY)


def calendar_attributes(date_column: str, *names: str) -> list[Column]:
    """Return the named calendar attributes of a date column, or all of them if no names are given."""
    fiscal_date = add_months(date_column, 1 - FISCAL_YEAR_START_MONTH)
    attributes = {
        "year": year(date_column),
        "month": month(date_column),
        "day": dayofmonth(date_column),
        "quarter": quarter(date_column),
        "day_of_week": day_of_week(date_column),
        "day_of_year": dayofyear(date_column),
        "week_of_year": weekofyear(date_column),
        "day_name": lit(DAY_NAMES)[day_of_week(date_column)],
        "month_name": concat(month(date_column).cast("string"), lit("月")),
        "quarter_name": concat(lit("Q"), quarter(date_column).cast("string")),
        "weekday_flag": when(is_weekend(date_column), WEEKEND).otherwise(WEEKDAY),
        "is_month_start": dayofmonth(date_column) == 1,
        "is_month_end": last_day(date_column) == col(date_column),
        "fiscal_year": year(fiscal_date),
        "fiscal_quarter": quarter(fiscal_date),
    }
    return [attributes[name].alias(name) for name in names or attributes]


def build_date_dimension(
    spark: SparkSession, start_date: date = FIRST_DAY, end_date: date = LAST_DAY
) -> DataFrame:
    """Build the date dimension: one row per ``date_key`` with all calendar attributes."""
    return date_range(spark, start_date, end_date, "date_key").select(
        "date_key", *calendar_attributes("date_key")
    )
