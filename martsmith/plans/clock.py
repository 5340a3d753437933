"""Logical run times for jobs. Models never read the system clock, so reruns are deterministic."""

from __future__ import annotations

from datetime import date, datetime, time, timedelta, timezone


def end_of_day(day: date) -> datetime:
    """Return midnight UTC at the end of the given business date."""
    return datetime.combine(day + timedelta(days=1), time(), timezone.utc)


def get_business_date(now: datetime) -> date:
    """Return the reporting date for a run at ``now``: the UTC date, or the previous day at exactly midnight."""
    return (now.astimezone(timezone.utc) - timedelta(microseconds=1)).date()


# Default reporting cutoff for the built-in queries: the end of 2024.
DEFAULT_AS_OF = date(2024, 12, 31)
DEFAULT_NOW = end_of_day(DEFAULT_AS_OF)
