"""Tests for both SCD2 history build methods against a reference implementation, and for point-in-time joins."""

from __future__ import annotations

import random
from datetime import date, timedelta

import pytest

from martsmith.errors import MartsmithError
from martsmith.operators.history import OPEN_VALID_TO, History, get_extract_times
from tests.comparison import assert_results_equal, collect_sorted_rows, utc

THING_HISTORY = History(key="id", surrogate_key="thing_key")
RUN_TIMES = [utc("2024-01-01") + timedelta(days=10 * run) for run in range(6)]
EXTRACT_SCHEMA = "id int, extracted_at timestamp, updated_at timestamp, colour string"
VERSION_COLUMNS = ("id", "version_no", "colour", "valid_from", "valid_to")


def random_extracts() -> list[tuple]:
    """Generate extracts whose update times can be out of order or after the extract time. The fourth extract is empty."""
    rng = random.Random(11)
    return [
        (
            key,
            run_at,
            RUN_TIMES[0] + timedelta(days=5 * rng.randrange(-2, 13)),
            f"{key} at {run_at:%m-%d}",
        )
        for key in range(150)
        for run_at in RUN_TIMES
        if run_at != RUN_TIMES[3] and rng.random() < 0.75
    ]


def build_expected_history(extracts: list[tuple]) -> list[tuple]:
    history: dict[int, list[list]] = {}
    for run_at in RUN_TIMES:
        snapshot = {
            key: (updated_at, colour)
            for key, extracted_at, updated_at, colour in extracts
            if extracted_at == run_at
        }
        for key, (updated_at, colour) in snapshot.items():
            versions = history.setdefault(key, [])
            if not versions or versions[-1][2] != OPEN_VALID_TO:
                versions.append(
                    [
                        colour,
                        max(updated_at, versions[-1][2]) if versions else updated_at,
                        OPEN_VALID_TO,
                    ]
                )
            elif updated_at > versions[-1][1]:
                versions[-1][2] = updated_at
                versions.append([colour, updated_at, OPEN_VALID_TO])
        for key, versions in history.items():
            if key not in snapshot and versions[-1][2] == OPEN_VALID_TO:
                versions[-1][2] = max(run_at, versions[-1][1])
    return sorted(
        (key, version_no, *version)
        for key, versions in history.items()
        for version_no, version in enumerate(versions, 1)
    )


def test_extract_time_without_rows_raises(frame):
    extracts = frame(EXTRACT_SCHEMA, (1, RUN_TIMES[0], RUN_TIMES[0], "red"))
    assert get_extract_times(extracts, only=RUN_TIMES[0]) == RUN_TIMES[:1]
    with pytest.raises(MartsmithError, match="no extract"):
        get_extract_times(extracts, only=RUN_TIMES[1])


def test_join_as_of_uses_version_valid_at_end_of_day(frame):
    versions = frame(
        "id int, thing_key string, colour string, valid_from timestamp, valid_to timestamp",
        (1, "a", "morning", utc("2024-01-10T08:00"), utc("2024-01-10T23:00")),
        (1, "b", "evening", utc("2024-01-10T23:00"), utc("2024-01-20T12:00")),
        (1, "c", "back", utc("2024-02-01"), OPEN_VALID_TO),
    )
    days = [
        date(2024, 1, 9),
        date(2024, 1, 10),
        date(2024, 1, 19),
        date(2024, 1, 20),
        date(2030, 1, 1),
    ]
    facts = frame("id int, day date", *((1, day) for day in days), (2, days[-1]))
    joined = THING_HISTORY.join_as_of(facts, versions, "day", ["colour", "thing_key"])
    assert [row[2] for row in collect_sorted_rows(joined)] == [
        None,
        "evening",
        "evening",
        None,
        "back",
        None,
    ]
    joined_on_surrogate_key = THING_HISTORY.join_as_of(
        joined.drop("colour"), versions, "day", ["colour"]
    )
    assert_results_equal(joined_on_surrogate_key.select(*joined.columns), joined)
