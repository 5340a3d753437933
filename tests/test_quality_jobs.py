"""Tests for the data quality dashboard and the accuracy of quantile and distinct-count sketches."""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from decimal import Decimal

import pytest
from pyspark.sql.functions import col, lit
from martsmith.operators import statistics
from martsmith.plans.quality import assessment, queries, value_rules
from tests.comparison import collect_sorted_rows, run_sql


def test_dashboard_uses_custom_impact_list(spark, frame, tmp_path):
    (tmp_path / "impact.csv").write_text(
        "table_name,key_field,business_impact,data_contamination,reason\n"
        "a,x,LOW,HIGH,\na,y,HIGH,MEDIUM,\na,z,LOW,LOW,\nunscored,x,HIGH,HIGH,\n"
    )
    scores = frame(
        "table_name string, quality_score decimal(5,2), quality_status string",
        ("a", Decimal("94.99"), "PASS"),
        ("a", Decimal("95.00"), "PASS"),
        ("unlisted", None, "FAIL"),
    )
    matrix = assessment.build_impact_matrix(
        assessment.read_impact_list(spark, str(tmp_path / "impact.csv"))
    )
    dashboard = assessment.build_dashboard(assessment.table_scores(scores), matrix)
    assert collect_sorted_rows(
        dashboard,
        "position",
        "key_field",
        "action_priority",
        "overall_quality_score",
        "quality_grade",
    ) == [
        (1, "y", "IMPROVE", 95, "GOOD"),
        (2, "x", "CONSIDER_FIX", 95, "GOOD"),
        (3, "z", "MONITOR", 95, "GOOD"),
        (4, None, "ASSESS", None, "POOR"),
    ]


def assert_close_in_rank(
    estimate: object, sorted_values: list, quantile: float
) -> None:
    below = bisect_left(sorted_values, estimate)
    at_or_below = bisect_right(sorted_values, estimate)
    assert below < at_or_below
    assert (
        below <= (quantile + 0.001) * len(sorted_values) + 1
        and at_or_below >= (quantile - 0.001) * len(sorted_values) - 1
    )


@pytest.mark.parametrize("data", ["medium_data", "awkward_data"])
def test_monthly_quantiles_are_observed_values_within_rank_tolerance(
    spark, request, data
):
    data_dir = request.getfixturevalue(data)
    monthly_amounts = {
        (table, month): sorted_amounts
        for table, column in value_rules.AMOUNT_COLUMNS.items()
        for month, sorted_amounts in collect_sorted_rows(
            run_sql(
                f"SELECT date_trunc('month', timezone('UTC', created_at))::DATE AS month,"
                f" list_sort(list({column})) AS amounts FROM {table} GROUP BY month",
                data_dir,
            )
        )
    }
    for table, month, count, minimum, median, p95, maximum in collect_sorted_rows(
        queries.amount_quantiles(spark, data_dir)
    ):
        sorted_amounts = monthly_amounts.pop((table, month))
        assert (count, minimum, maximum) == (
            len(sorted_amounts),
            sorted_amounts[0],
            sorted_amounts[-1],
        )
        assert_close_in_rank(median, sorted_amounts, 0.5)
        assert_close_in_rank(p95, sorted_amounts, 0.95)
    assert not monthly_amounts


@pytest.mark.parametrize("data", ["medium_data", "awkward_data"])
def test_distinct_estimates_are_within_five_percent(spark, request, data):
    data_dir = request.getfixturevalue(data)
    estimates = collect_sorted_rows(queries.key_uniqueness(spark, data_dir))
    assert len(estimates) == 10
    for table, column, count, estimate, distinct_pct in estimates:
        exact_counts = run_sql(
            f"SELECT count({column}), count(DISTINCT {column}) FROM {table}", data_dir
        )
        [(non_null_count, distinct_count)] = collect_sorted_rows(exact_counts)
        assert (
            count
            == non_null_count
            >= estimate
            == pytest.approx(distinct_count, rel=0.05)
        )
        assert distinct_pct == (
            pytest.approx(100 * estimate / count) if count else None
        )


def test_sketches_remain_accurate_after_compression(spark):
    df = spark.range(1_000_000, numPartitions=16).withColumn(
        "text", (col("id") % 400_000).cast("string")
    )
    estimates = collect_sorted_rows(
        statistics.estimate_uniqueness(df, ["id", "text"]), "distinct_estimate"
    )
    assert [estimate for (estimate,) in estimates] == pytest.approx(
        [400_000, 1_000_000], rel=0.03
    )
    quantiles = statistics.estimate_quantiles(
        df, "id", lit("all"), {"median": 0.5, "p95": 0.95}
    ).first()
    assert [quantiles.median, quantiles.p95] == pytest.approx(
        [500_000, 950_000], abs=1_000
    )
