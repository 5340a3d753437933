"""Tests comparing distributed row numbering and quantiles with Spark window functions and NumPy."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, ntile, rank, row_number

from martsmith.operators import ranking
from tests.comparison import assert_results_equal, collect_sorted_rows, session_settings


@pytest.fixture(autouse=True)
def many_slices(spark):
    """Disable AQE coalescing, which would merge small inputs into one partition and leave the offsets untested."""
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        yield


@pytest.fixture
def lopsided(frame):
    """Return a skewed DataFrame: about half the rows share one group, some have a null group, and most values tie."""
    rng = random.Random(5)
    rows = [
        (
            n,
            rng.choice(["hot"] * 3 + [None, "a", f"g{n}"]),
            rng.choice([0, 0, 0, n % 17]),
        )
        for n in range(503)
    ]
    return frame("id int, group string, value int", *rows)


def test_global_row_number_matches_window_function(lopsided):
    order_by = [desc("value"), "id"]
    numbered, total = ranking.with_global_row_number(lopsided, order_by)
    assert total == 503
    assert_results_equal(
        numbered,
        lopsided.withColumn(
            "position", row_number().over(Window.orderBy(*order_by)).cast("bigint")
        ),
    )


def test_group_row_number_splits_skewed_group_across_partitions(lopsided):
    numbered = ranking.with_group_row_number(lopsided, "group", ["value", "id"], "n")
    window = Window.partitionBy("group").orderBy("value", "id")
    assert_results_equal(
        numbered, lopsided.withColumn("n", row_number().over(window).cast("bigint"))
    )
    partition_sizes = (
        lopsided.sparkSession.read.parquet(*numbered.inputFiles())
        .groupBy("_slice")
        .count()
    )
    assert max(count for _, count in collect_sorted_rows(partition_sizes)) < 503 / 4


def test_multiple_rankings_and_tie_bounds_match_window_functions(lopsided):
    ranked, total = ranking.with_ranks(
        lopsided, "id", {"up": col("value"), "down": -col("value")}
    )
    with_bounds = ranking.with_group_position_bounds(
        ranked, "value", "up", first="first", last="last"
    )
    expected = lopsided.select(
        "id",
        row_number().over(Window.orderBy("value", "id")).alias("up"),
        row_number().over(Window.orderBy(desc("value"), "id")).alias("down"),
        rank().over(Window.orderBy("value")).alias("first"),
        F.count("*").over(Window.orderBy("value")).alias("last"),
    )
    assert (total, collect_sorted_rows(with_bounds, *expected.columns)) == (
        503,
        collect_sorted_rows(expected),
    )


@pytest.mark.parametrize("total", [1, 4, 5, 13])
def test_ntile_from_position_matches_spark_ntile(spark, total):
    ntiles = spark.range(1, total + 1).select(
        ranking.ntile_from_position(col("id"), total, 5),
        ntile(5).over(Window.orderBy("id")),
    )
    assert all(actual == expected for actual, expected in ntiles.collect())


@pytest.mark.parametrize("fraction", [0, 0.5, 0.95, 1])
def test_exact_quantile_matches_numpy(frame, fraction):
    rng = random.Random(2)
    values = [rng.choice([7.0, rng.gauss(0, 50)]) for _ in range(400)]
    count, quantile = ranking.exact_quantile(
        frame("x double", None, *values), "x", fraction
    ).first()
    assert (count, quantile) == (400, pytest.approx(np.quantile(values, fraction)))


def test_handles_empty_and_all_null_input(frame):
    numbered, total = ranking.with_global_row_number(frame("x int"), ["x"])
    assert (numbered.count(), total) == (0, 0)
    assert collect_sorted_rows(
        ranking.exact_quantile(frame("x int", None), "x", 0.5)
    ) == [(0, None)]
