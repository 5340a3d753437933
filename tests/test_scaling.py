"""Tests that query plans scale on a cluster: skewed joins are split, scans are pruned, and no join is a nested loop."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, spark_partition_id, when

from martsmith.definitions import build_definition_sql
from martsmith.operators.joins import Salting, lookup
from martsmith.plans.cafe import queries as cafe
from martsmith.plans.lake import queries as lake
from martsmith.plans.mall import queries as mall
from martsmith.plans.metrics import queries as metrics
from martsmith.plans.monitoring import queries as monitoring
from martsmith.plans.quality import queries as quality
from martsmith.sources.cafe import ORDERS, export_archive, read_exports
from martsmith.sources.mall import SCHEMAS, Mall
from tests.comparison import (
    assert_results_equal,
    collect_sorted_rows,
    run_sql,
    session_settings,
)
from tests.test_definitions import QUERY_BY_DEFINITION

# Simulate large inputs on small data: disable auto-broadcast joins and lower the AQE size thresholds for skew handling.
LARGE_SCALE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "4k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "4k",
}


@pytest.fixture
def plan_of(capsys):
    def explain(df: DataFrame, run: bool = False) -> str:
        if run:
            df.collect()
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.fixture(scope="module")
def hot_data(spark, medium_data, tmp_path_factory) -> str:
    """Write skewed sample tables: one customer has a third of the orders; one order and product, a third of the items."""
    original = Mall(spark, medium_data)
    skewed = Mall(spark, str(tmp_path_factory.mktemp("hot")))
    foreign_keys = {
        "mall_orders": ["customer_id"],
        "mall_order_items": ["order_id", "product_id"],
    }
    for name in SCHEMAS:
        df = original.all_rows(name)
        for column in foreign_keys.get(name, []):
            use_hot_key = pmod(F.hash(df.columns[0], lit(column)), lit(3)) == 0
            df = df.withColumn(column, when(use_hot_key, 100).otherwise(col(column)))
        df.repartition(6).write.parquet(skewed.path(name))
    return skewed.folder


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_aqe_splits_skewed_lookup_but_not_plain_join(spark, plan_of, how):
    ids = spark.range(30_000, numPartitions=6)
    df = ids.selectExpr(
        "if(id % 3 = 0, 7, id % 1000) AS key", "md5(string(id)) AS padding"
    )
    lookup_df = spark.range(2_000).groupBy((col("id") % 900).alias("key")).count()

    def aggregate_by_key(joined: DataFrame) -> DataFrame:
        return joined.groupBy("key").agg(*map(F.max, joined.columns[1:]))

    with session_settings(spark, LARGE_SCALE_CONF):
        actual = aggregate_by_key(lookup(df, lookup_df, "key", how))
        expected = aggregate_by_key(df.join(lookup_df, "key", how))
        assert "skew=true" in plan_of(actual, run=True)
        assert "skew=true" not in plan_of(expected, run=True)
        assert_results_equal(actual, expected)


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
@pytest.mark.parametrize("null_matches", [False, True])
def test_salted_lookup_matches_unsalted_lookup(spark, how, null_matches):
    """Cover three hot keys: one matching two lookup rows, one missing from the lookup table, and null."""
    key_expr = (
        "CASE id % 4 WHEN 0 THEN 7 WHEN 1 THEN -1 WHEN 2 THEN id % 500 END AS key"
    )
    df = spark.range(4_000).selectExpr("id", key_expr)
    lookup_df = spark.range(410).selectExpr(
        "nullif(int(id % 400), 0) AS key", "id AS entry"
    )
    unsalted = lookup(df, lookup_df, "key", how, null_matches=null_matches)
    assert_results_equal(
        lookup(
            df, lookup_df, "key", how, null_matches=null_matches, salting=Salting("id")
        ),
        unsalted,
    )


def test_salting_balances_partitions_without_aqe(spark):
    df = spark.range(30_000).selectExpr("id", "if(id % 3 = 0, 7, id % 1000) AS key")
    lookup_df = spark.range(1_000).toDF("key")

    def get_max_partition_fraction(salting: Salting | None) -> float:
        partition_sizes = (
            lookup(df, lookup_df, "key", salting=salting)
            .groupBy(spark_partition_id())
            .count()
        )
        return max(count for _, count in partition_sizes.collect()) / 30_000

    with session_settings(
        spark, LARGE_SCALE_CONF | {"spark.sql.adaptive.enabled": "false"}
    ):
        assert get_max_partition_fraction(None) > 1 / 3
        assert get_max_partition_fraction(Salting("id")) < 2 / 32


def test_lookup_matches_across_integer_types_and_null_safe_join_is_opt_in(frame):
    df = frame("key bigint", None, 1)
    lookup_df = frame("key int, name string", (None, "nobody"), (1, "one"))
    assert collect_sorted_rows(lookup(df, lookup_df, "key")) == [
        (None, None),
        (1, "one"),
    ]
    assert collect_sorted_rows(lookup(df, lookup_df, "key", null_matches=True)) == [
        (None, "nobody"),
        (1, "one"),
    ]


@pytest.mark.parametrize(
    ("query", "hot_joins"),
    [
        (mall.order_fact, 1),
        (mall.order_item_fact, 3),
        (mall.daily_sales, 1),
        (mall.product_profit, 1),
        (mall.order_payment_status, 1),
        (mall.region_then_and_now, 1),
        (metrics.month_by_region, 1),
        (metrics.top_categories, 2),
    ],
)
def test_aqe_splits_hot_keys_missed_by_sampling(
    spark, hot_data, plan_of, monkeypatch, query, hot_joins
):
    expected = query(spark, hot_data).toArrow()
    monkeypatch.setattr(
        type(spark.range(0)), "sample", lambda df, *_, **__: df.limit(0)
    )
    with session_settings(spark, LARGE_SCALE_CONF):
        actual = query(spark, hot_data)
        assert (
            len(
                re.findall(
                    r"^\(\d+\) \w+Join\(skew=true\)",
                    plan_of(actual, run=True),
                    re.MULTILINE,
                )
            )
            >= hot_joins
        )
        assert_results_equal(actual, expected)


@pytest.mark.parametrize(
    ("query", "hot_joins"),
    [
        (mall.order_fact, 1),
        (mall.order_item_fact, 3),
        (mall.sales_wide, 3),
        (mall.category_sales_rollup, 2),
        (mall.customer_segments, 1),
        (mall.order_processing, 1),
        (mall.product_profit, 1),
        (mall.order_payment_status, 1),
        (metrics.request_batch, 1),
    ],
)
def test_models_salt_skewed_joins(spark, hot_data, plan_of, query, hot_joins):
    salted = query(spark, hot_data)
    assert plan_of(salted).count("explode(sequence(") >= hot_joins
    definition_name = next(
        name for name, candidate in QUERY_BY_DEFINITION.items() if candidate is query
    )
    assert_results_equal(
        salted, run_sql(build_definition_sql(definition_name), hot_data)
    )


def test_table_is_sampled_once_per_join_key(spark, monkeypatch):
    df = spark.range(30_000).selectExpr("id", "id % 3 AS key")
    lookup(df, spark.range(3).toDF("key"), "key", salting=Salting("id"))
    monkeypatch.setattr(type(df), "sample", None)
    assert (
        lookup(
            df.limit(5), spark.range(9).toDF("key"), "key", salting=Salting("id", df)
        ).count()
        == 5
    )


@pytest.mark.parametrize(
    "query",
    [
        cafe.source_tests,
        lake.late_rows,
        mall.sales_wide,
        mall.category_sales_rollup,
        quality.foreign_billing_addresses,
        quality.outliers,
        monitoring.dimension_volume,
        monitoring.operations_report,
        metrics.adhoc,
    ],
)
def test_plans_avoid_nested_loop_joins_and_python_udfs(
    spark, small_data, plan_of, query
):
    assert not re.search(
        "NestedLoop|Cartesian|Python|InPandas", plan_of(query(spark, small_data))
    )


@pytest.mark.parametrize("query", [cafe.orders_mart, mall.product_performance])
def test_rankings_avoid_window_functions(spark, small_data, plan_of, query):
    assert not re.search("Window|SinglePartition", plan_of(query(spark, small_data)))


def test_order_fact_does_not_scan_json_columns_or_addresses(spark, small_data, plan_of):
    assert not re.search(
        "_metadata|gateway_response|mall_addresses",
        plan_of(mall.order_fact(spark, small_data)),
    )


def test_batch_filter_prunes_delivery_partitions(spark, small_data, plan_of):
    orders = read_exports(spark, export_archive(spark, small_data, [ORDERS]), [ORDERS])[
        ORDERS
    ]
    assert re.search(
        r"PartitionFilters.*delivery#\d+ = 2", plan_of(orders.where("batch_no = 2"))
    )


def test_monitors_push_down_time_range_filters(spark, small_data, plan_of):
    pushed_filters = " ".join(
        re.findall("PushedFilters.*", plan_of(monitoring.volume(spark, small_data)))
    )
    assert "GreaterThanOrEqual(registration_date,2024-12-16)" in pushed_filters
    assert pushed_filters.count("GreaterThanOrEqual(created_at") == 2
