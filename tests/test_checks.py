"""Tests for data checks, declared suites, contracts, constraints and quality scores, using handwritten rows."""

from __future__ import annotations

from datetime import date
from decimal import Decimal
from itertools import product

import pytest
from pyspark.sql.functions import col, when

from martsmith.operators import checks, scores
from martsmith.operators.constraints import Constraints
from martsmith.operators.schemas import get_column_types, diff_schemas
from tests.comparison import collect_sorted_rows, utc, collect_values


def test_null_handling_in_each_check(frame):
    df = frame("x int", None, None, 1, 1, 1, 2, -9)
    assert collect_sorted_rows(checks.not_null(df, "x")) == [(None,), (None,)]
    assert collect_sorted_rows(checks.unique(df, "x")) == [(1, 3)]
    assert collect_sorted_rows(checks.find_duplicate_combinations(df, ["x"])) == [
        (None, 2),
        (1, 3),
    ]
    assert collect_sorted_rows(checks.primary_key(df.distinct(), "x")) == [(None, 1)]
    assert collect_sorted_rows(checks.accepted_values(df, "x", [2, -9])) == [(1, 3)]
    assert collect_sorted_rows(checks.find_out_of_range_rows(df, "x", -9, 1)) == [(2,)]
    assert collect_sorted_rows(checks.not_negative(df, "x")) == [(-9,)]
    assert collect_sorted_rows(
        checks.relationship(df, "x", frame("id int", None, 2, 2), "id")
    ) == [(-9, 1), (1, 3)]


def test_most_common_values(frame):
    df = frame("x int", None, None, None, 5, 5, 3, 4)
    assert checks.most_common_in(df, "x", [5]).isEmpty()
    assert collect_sorted_rows(checks.most_common_in(df, "x", [5, 4], top=2)) == [
        (3, 1)
    ]


def test_recency_check_ignores_future_dates(frame):
    today = date(2024, 6, 30)
    assert (
        checks.recent_data(
            frame("d date", date(2024, 6, 23)), "d", today, days=7
        ).count()
        == 0
    )
    assert (
        checks.recent_data(
            frame("d date", date(2024, 6, 22), date(2024, 7, 1)), "d", today, days=7
        ).count()
        == 1
    )


@pytest.mark.parametrize("keys", [[], [(1, 1, 1)], [(1, 2, 1), (2, 2, 2)]])
def test_definite_composite_foreign_key_violations_match_sql_not_in(spark, frame, keys):
    child_df = frame("a int, b int, c int", *product([None, 1, 2], repeat=3))
    parent_df = frame("x int, y int, z int", *keys)
    violations = checks.find_foreign_key_violations(
        child_df, ["a", "b", "c"], parent_df, ["x", "y", "z"]
    )
    expected = spark.sql(
        "SELECT * FROM {r} WHERE (a, b, c) NOT IN (SELECT x, y, z FROM {p})",
        r=child_df,
        p=parent_df,
    )
    assert violations.count() == 27 - len(keys)
    assert collect_sorted_rows(
        violations.filter("is_certain"), "a", "b", "c"
    ) == collect_sorted_rows(expected)


def test_outlier_detection_requires_nonzero_variance(frame):
    assert collect_values(
        checks.find_outliers(frame("x int", None, *[1] * 20, 100), "x"), "x"
    ) == [100]
    assert checks.find_outliers(frame("x int", 4, 4, 4), "x", limit=0).isEmpty()
    assert checks.find_outliers(frame("x int", 4), "x", limit=0).isEmpty()


def test_schema_diff_ignores_column_order_case_and_nullability(spark):
    old_schema = get_column_types("a int NOT NULL, b string, c decimal(8,2)")
    assert (
        diff_schemas(old_schema, get_column_types("C decimal(8,2), b string, a int"))
        == []
    )
    assert diff_schemas(
        old_schema, get_column_types("a int, renamed string, c double")
    ) == [
        ("b", "column_removed", "string", None),
        ("c", "type_changed", "decimal(8,2)", "double"),
        ("renamed", "column_added", None, "string"),
    ]


def test_quarantined_rows_list_all_violated_constraints(frame):
    df = frame(
        "code string, n int",
        ("a", 1),
        ("a", -1),
        ("b", None),
        (None, 1),
        (None, 1),
        ("c", -1),
    )
    accepted, quarantined = Constraints({"positive": "n > 0"}, unique=["code"]).screen(
        df
    )
    assert collect_sorted_rows(accepted) == [(None, 1), (None, 1), ("b", None)]
    assert collect_sorted_rows(quarantined) == [
        ("a", -1, ["positive", "unique_code"]),
        ("a", 1, ["unique_code"]),
        ("c", -1, ["positive"]),
    ]


def test_generated_columns_are_validated_if_present_and_computed_if_missing(frame):
    constraints = Constraints(generated={"total": "a + b"})
    df = frame("a int, b int, total int", (1, 2, 3), (1, 2, 4))
    assert collect_sorted_rows(constraints.screen(df).quarantined) == [
        (1, 2, 4, ["generated_total"])
    ]
    assert collect_sorted_rows(constraints.screen(df.drop("total")).accepted) == [
        (1, 2, 3),
        (1, 2, 3),
    ]


def test_score_that_rounds_up_to_threshold_still_fails(spark):
    df = spark.range(100_000).select(when(col("id") < 94_999, 1).alias("x"))
    scored = scores.with_quality_scores(
        scores.profile_columns(df, complete=["x"], valid={"x": col("x") > 0})
    )
    assert collect_sorted_rows(scored) == [
        ("completeness", "x", 100_000, 94_999, Decimal("95.00"), "FAIL"),
        ("validity", "x", 94_999, 94_999, Decimal("100.00"), "PASS"),
    ]
