"""Date and timestamp expressions. Day and hour boundaries are always in UTC."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    add_months,
    date_from_unix_date,
    dayofmonth,
    dayofweek,
    floor,
    lit,
    month,
    pmod,
    timestamp_micros,
    timestamp_seconds,
    unix_date,
    unix_micros,
    unix_seconds,
    year,
)

HOUR = timedelta(hours=1)
DAY = timedelta(days=1)
WEEK = timedelta(weeks=1)

_MICROSECOND = timedelta(microseconds=1)


def floor_time(timestamp: Column | str, interval: timedelta) -> Column:
    """Truncate a timestamp to the start of its half-open bucket of length ``interval``."""
    micros = unix_micros(timestamp)
    return timestamp_micros(micros - pmod(micros, lit(interval // _MICROSECOND)))


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC calendar date of a timestamp."""
    return date_from_unix_date(
        floor(unix_seconds(timestamp) / DAY.total_seconds()).cast("int")
    )


def utc_hour(timestamp: Column | str) -> Column:
    """Return the UTC hour of the day, 0 to 23."""
    return pmod(floor(unix_seconds(timestamp) / HOUR.total_seconds()), lit(24)).cast(
        "int"
    )


def utc_midnight(day: Column | str) -> Column:
    """Return the timestamp of 00:00 UTC on the given date."""
    return timestamp_seconds(unix_date(day).cast("bigint") * int(DAY.total_seconds()))


def elapsed(start: Column | str, end: Column | str, unit: timedelta) -> Column:
    """Return the elapsed time as a fractional number of ``unit``, negative if ``end`` precedes ``start``."""
    return (unix_micros(end) - unix_micros(start)) / (unit // _MICROSECOND)


def day_of_week(day: Column | str) -> Column:
    """Return the day of the week, from 0 (Sunday) to 6 (Saturday)."""
    return dayofweek(day) - 1


def is_weekend(day: Column | str) -> Column:
    """Check whether the date is a Saturday or Sunday."""
    return day_of_week(day).isin(0, 6)


def subtract_years(day: date, years: int) -> Column:
    """Subtract years from a date. 29 February falls back to the 28th in non-leap years."""
    return add_months(lit(day), -12 * years)


def full_years_between(start: Column | str, end: date) -> Column:
    """Return the full years from ``start`` to ``end``, truncated toward zero as in an age calculation."""

    def to_yyyymmdd(day: Column | str) -> Column:
        return year(day).cast("bigint") * 10_000 + month(day) * 100 + dayofmonth(day)

    return ((to_yyyymmdd(lit(end)) - to_yyyymmdd(start)) / 10_000).cast("bigint")
