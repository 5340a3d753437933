"""Tests for upserts, deletes, partial updates and latest-record deduplication."""

from __future__ import annotations

import pytest
from pyspark.sql.functions import col

from martsmith.operators.duplicates import keep_latest
from martsmith.operators.merge import merge, update
from tests.comparison import collect_sorted_rows


def test_merge_applies_inserts_updates_and_deletes(frame):
    target = frame(
        "id int, name string",
        (1, "kept"),
        (2, None),
        (3, "old"),
        (4, "leaving"),
        (7, "named"),
    )
    source = frame(
        "id int, name string, gone boolean",
        (2, None, False),
        (3, "new", None),
        (4, "leaving", True),
        (5, "arrived", False),
        (6, "never here", True),
        (7, None, False),
    )
    merged = merge(
        target, source, "id", delete_when=col("gone"), ignore_changes_in=["gone"]
    )
    assert collect_sorted_rows(merged.rows) == [
        (1, "kept", None),
        (2, None, False),
        (3, "new", None),
        (5, "arrived", False),
        (7, None, False),
    ]
    assert merged.counts() == {"inserted": 1, "changed": 2, "deleted": 1}


def test_merge_preserves_columns_missing_from_source(frame):
    target = frame("id int, name string, note string", (1, "old", "mine"))
    assert collect_sorted_rows(
        merge(target, frame("id int, name string", (1, "new")), "id").rows
    ) == [(1, "new", "mine")]


def test_updates_can_set_null_and_never_insert(frame):
    target = frame("id int, fee int, note string", (1, 5, "a"), (2, 6, "b"))
    changes = frame("id int, fee int", (1, None), (9, 1))
    assert collect_sorted_rows(update(target, changes, "id")) == [
        (1, None, "a"),
        (2, 6, "b"),
    ]
    with pytest.raises(ValueError):
        update(target, frame("id int, other int", (1, 1)), "id")


def test_deduplication_keeps_entire_latest_row_including_nulls(frame):
    df = frame(
        "id int, n int, name string",
        (1, 1, "old"),
        (1, 2, None),
        (1, 2, None),
        (None, 1, "x"),
    )
    assert collect_sorted_rows(keep_latest(df, "id", "n", count_as="rows")) == [
        (None, 1, "x", 1),
        (1, 2, None, 3),
    ]
