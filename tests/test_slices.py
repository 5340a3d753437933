"""Tests that month-sliced joins and single-shuffle aggregations match plain Spark results with balanced partitions."""

from __future__ import annotations

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    count_distinct,
    date_add,
    expr,
    spark_partition_id,
)

from martsmith.operators.joins import Salting, aggregate_per_key
from martsmith.operators.slices import MonthSlices
from tests.comparison import assert_results_equal, collect_sorted_rows


@pytest.fixture
def rows(spark) -> DataFrame:
    """Return skewed rows: a third share one key, some have a null key, most are in December and none are in January."""
    return spark.range(30_000).selectExpr(
        "id",
        "if(id % 3 = 0, 7, nullif(id % 1001, 0)) AS key",
        "date_add(if(id % 10 = 0, DATE'2024-02-01', DATE'2023-12-01'), int(id % 29)) AS day",
    )


@pytest.fixture
def slices(rows, monkeypatch) -> MonthSlices:
    monkeypatch.setattr("martsmith.operators.slices.ROWS_PER_SLICE", 2_000)
    return MonthSlices(rows, "day", "month")


@pytest.mark.parametrize("how", ["left", "inner"])
def test_lookup_distributes_hot_key_with_one_month_per_partition(
    spark, rows, slices, how
):
    lookup_df = spark.range(2_700).selectExpr(
        "int(id / 3) AS key",
        "id AS entry",
        "date_add(DATE'2023-11-01', int(id % 3) * 50) AS since",
    )
    lookup_df = lookup_df.withColumn("until", date_add("since", 45))
    is_effective = expr("day BETWEEN since AND until")
    joined = slices.lookup(
        rows, lookup_df, "key", ("since", "until"), how, is_effective, Salting("id")
    )
    expected = rows.join(lookup_df, (rows.key == lookup_df.key) & is_effective, how)
    assert_results_equal(joined.select("id", "entry"), expected.select("id", "entry"))
    partition_stats = collect_sorted_rows(
        joined.groupBy(spark_partition_id()).agg(count("*"), count_distinct("month"))
    )
    assert all(
        row_count < 3_000 and month_count == 1
        for _, row_count, month_count in partition_stats
    )


@pytest.mark.parametrize("how", ["left", "inner"])
def test_each_slice_fetches_referenced_lookup_rows(spark, rows, slices, how):
    lookup_df = spark.range(900).selectExpr("nullif(id, 0) AS key", "-id AS entry")
    assigned = slices.assign(rows, "id")
    joined = slices.fetch(slices.gather(assigned), lookup_df, ["key"], how, assigned)
    assert_results_equal(
        joined.select("id", "entry"),
        rows.join(lookup_df, "key", how).select("id", "entry"),
    )


def test_keys_are_colocated_by_owner_unless_owner_is_skewed(rows, slices):
    df = rows.withColumn("owner", expr("if(key < 400, 0, nullif(key % 200 + 1, 5))"))
    lookup_df = df.groupBy("key", "owner").agg(
        F.min("day").alias("since"), F.max("day").alias("until")
    )
    group = slices.group_by_owner(df, "key", "owner")
    joined = slices.lookup(
        df,
        lookup_df,
        "key",
        ("since", "until"),
        "inner",
        salting=Salting("id"),
        group=group,
    )
    assert_results_equal(
        joined.select("id", "owner"), df.filter("key IS NOT NULL").select("id", "owner")
    )
    with_partition_id = joined.withColumn("task", spark_partition_id())
    non_skewed = (
        with_partition_id.filter("owner IS DISTINCT FROM 0")
        .groupBy("owner", "month")
        .agg(count_distinct("task"))
    )
    assert {partition_count for _, _, partition_count in non_skewed.collect()} == {1}
    assert all(
        row_count < 3_000
        for _, row_count in collect_sorted_rows(
            with_partition_id.groupBy("task").count()
        )
    )


def test_skewed_non_skewed_and_null_keys_are_each_aggregated_once(rows):
    def aggregate(df: DataFrame) -> DataFrame:
        return df.groupBy("key").agg(
            count_distinct("day").alias("days"), F.sum("id").alias("ids")
        )

    assert_results_equal(aggregate_per_key(rows, "key", aggregate), aggregate(rows))
