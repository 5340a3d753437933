"""Tests for the volume baseline and customer clustering models: invariants and accuracy on held-out data."""

from __future__ import annotations

from datetime import timedelta

import numpy as np
import pytest
from pyspark.sql.functions import col

from martsmith.definitions import build_definition_sql
from martsmith.functions.times import HOUR
from martsmith.operators.baseline import VolumeBaseline
from martsmith.operators.clustering import ClusterModel
from martsmith.plans.mall.queries import customer_clusters
from martsmith.plans.monitoring.queries import volume_baseline
from martsmith.sources.mall import Mall
from tests.awkward_data import NOW
from tests.comparison import (
    assert_results_equal,
    run_sql,
    session_settings,
    utc,
    collect_values,
)

FEATURES = ["recency_feature", "frequency_feature", "monetary_feature"]


@pytest.fixture(params=["small_data", "medium_data", "awkward_data"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def test_baseline_outperforms_hourly_means_with_tight_bounds(spark, data_dir):
    hourly = (
        volume_baseline(spark, data_dir)
        .toArrow()
        .to_pandas()
        .sort_values("bucket_start")
    )
    assert (
        set(hourly.bucket_start.diff().dropna()) == {HOUR}
        and hourly.bucket_start.max() == NOW - HOUR
    )
    assert (
        hourly.order_count.sum()
        == Mall(spark, data_dir).orders.where(col("created_at") < NOW).count()
    )
    assert hourly.order_count.iloc[0] > 0 and (~hourly.is_training).sum() == 48
    assert hourly.eval("0 <= lower_bound <= expected_count <= upper_bound < 1e9").all()
    assert (
        hourly.is_anomaly != hourly.eval("lower_bound <= order_count <= upper_bound")
    ).all()

    training = hourly[hourly.is_training]
    mse = np.mean((training.order_count - training.expected_count) ** 2)
    hourly_means = training.groupby(
        training.bucket_start.dt.hour
    ).order_count.transform("mean")
    assert mse <= np.mean((training.order_count - hourly_means) ** 2)
    assert training.is_anomaly.mean() <= 0.05
    assert (training.upper_bound - training.lower_bound).mean() <= 8 * np.sqrt(mse) + 2


def test_baseline_predicts_held_out_days_and_detects_outage(frame):
    hour = np.arange(24 * 7 * 20 + 48)
    rate = (
        (40 + hour / 40)
        * (1.2 + np.sin(hour * np.pi / 12))
        * np.where(hour // 24 % 7 == 0, 1.6, 1)
    )
    counts = np.random.default_rng(3).poisson(rate)
    outage_hour = len(hour) - 18
    counts[outage_hour] = 0
    start = utc("2024-01-01")
    df = frame(
        "bucket_start timestamp, row_count bigint",
        *((start + int(n) * HOUR, int(counts[n])) for n in hour),
    )
    is_training = col("bucket_start") < start + timedelta(weeks=20)

    held_out = (
        VolumeBaseline.fit(df.where(is_training))
        .score(df.where(~is_training))
        .orderBy("bucket_start")
    )
    assert (
        np.mean(np.abs(collect_values(held_out, "expected_count") / rate[-48:] - 1))
        < 0.08
    )
    anomalies = collect_values(held_out.where("is_anomaly"), "bucket_start")
    assert start + outage_hour * HOUR in anomalies and len(anomalies) <= 3


def test_customer_clusters_are_compact_and_cover_customers_with_orders(spark, data_dir):
    clustered = customer_clusters(spark, data_dir)
    expected_features_sql = f"""
        SELECT customer_id, ln(1 + greatest(days_since_last_order, 0)) AS recency_feature,
               ln(total_orders) AS frequency_feature, ln(1 + total_spent) AS monetary_feature
        FROM ({build_definition_sql("customer_segments")}) WHERE total_orders > 0"""
    assert_results_equal(
        clustered.drop("cluster_id"), run_sql(expected_features_sql, data_dir)
    )

    customers = clustered.toArrow().to_pandas()
    points = (customers[FEATURES] / customers[FEATURES].std()).to_numpy()
    labels = customers.cluster_id.to_numpy()
    assert set(labels) == set(range(6))
    centroids = np.array(
        [points[labels == cluster].mean(axis=0) for cluster in range(6)]
    )
    squared_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert np.mean(squared_distances.argmin(axis=1) == labels) >= 0.95
    assert ((points - centroids[labels]) ** 2).sum() <= (
        (points - points.mean(axis=0)) ** 2
    ).sum() / 2


def test_clusters_are_independent_of_partitioning(spark, medium_data):
    expected = customer_clusters(spark, medium_data)
    shuffle_conf = {
        "spark.sql.shuffle.partitions": "3",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with session_settings(spark, shuffle_conf):
        assert_results_equal(customer_clusters(spark, medium_data), expected)


@pytest.mark.parametrize(
    "distinct", [[], [5.0], [1.0, 2.0, 3.0], [0.0, 1e-3, 2e-3, 3e-3, 4e-3, 1e3]]
)
def test_cluster_model_round_trips_and_has_one_cluster_per_distinct_point(
    spark, frame, distinct
):
    df = frame("x double, constant double", *((x, 7.0) for x in distinct * 3))
    model = ClusterModel.fit(df, ["x", "constant"], count=6)
    assert ClusterModel.from_rows(model.to_rows(spark)) == model
    assert collect_values(df, model.nearest()) == list(range(len(distinct))) * 3
