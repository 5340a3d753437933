"""Tests for the shared helpers: connected components, skew join, batching and span expressions."""

from __future__ import annotations

import random
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, spark_partition_id

from martsmith.llm import spans
from martsmith.llm.batches import split_batches_by_size, rebatch_by_key
from martsmith.llm.components import connected_components
from martsmith.llm.logistic import fit_logistic, sigmoid
from martsmith.llm.runtime import CheckpointWorkspace
from martsmith.llm.skew import skew_join, bounded_sample
from tests.comparison import (
    assert_results_equal,
    collect_sorted_rows,
    session_settings,
    collect_values,
)
from tests.llm.brute_force import find_connected_components

NO_AQE_OR_BROADCAST_CONF = {
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


def test_connected_components_handles_graph_too_large_for_one_task(spark, frame):
    rng = random.Random(1)
    chain_nodes = rng.sample(range(300), 300)
    star_edges = [(1500, leaf) for leaf in range(1000, 1400)]
    edges = [
        *zip(chain_nodes, chain_nodes[1:]),
        *star_edges,
        (7000, 7000),
        (-3, 8000),
        (8000, -3),
    ]
    edges += [
        (rng.randrange(2000, 2600), rng.randrange(2000, 2600)) for _ in range(320)
    ]
    expected = find_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    with session_settings(
        spark, NO_AQE_OR_BROADCAST_CONF
    ), CheckpointWorkspace() as workspace:
        actual = collect_sorted_rows(
            connected_components(
                frame("node long, root long", *edges), workspace, edges_in_memory=20
            )
        )
    assert actual == sorted(
        (node, root) for node, root in expected.items() if node != root
    )


@pytest.mark.parametrize("how", ["inner", "left"])
def test_skew_join_matches_regular_join_and_keeps_hot_key_distributed(spark, how):
    skewed_df = spark.range(9000, numPartitions=6).selectExpr(
        "id", "if(id % 3 = 0, 7, nullif(id % 500, 1)) AS key"
    )
    lookup_df = skewed_df.filter("key < 450").groupBy("key").count()
    with session_settings(spark, NO_AQE_OR_BROADCAST_CONF):
        joined_df = skew_join(skewed_df, lookup_df, "key", "count", how, hot_keys=3)
        assert_results_equal(joined_df, skewed_df.join(lookup_df, "key", how))
        assert (
            max(
                collect_values(joined_df.groupBy(spark_partition_id()).count(), "count")
            )
            < 9000 / 6
        )


def test_sample_is_bounded_and_independent_of_partitioning(spark):
    samples = [
        collect_values(
            bounded_sample(spark.range(5000, numPartitions=n), "id", 40, 5000), "id"
        )
        for n in (1, 7)
    ]
    assert samples[0] == samples[1] and len(set(samples[0])) == 40


def test_rebatching_preserves_rows_and_does_not_split_groups():
    keys = np.repeat(np.arange(30), np.arange(30) % 7 + 1)
    tables = list(
        rebatch_by_key(iter(pa.table({"key": keys}).to_batches(5)), "key", rows=12)
    )
    assert np.array_equal(np.concatenate([table["key"] for table in tables]), keys)
    assert len(tables) > 5 and sum(len(table["key"].unique()) for table in tables) == 30

    text_batch = pa.record_batch({"text": [b"x" * 400_000] * 7 + [None]})
    assert [
        len(batch) for batch in split_batches_by_size(iter([text_batch]), "text")
    ] == [2, 3, 3]


def test_logistic_regression_recovers_known_weights():
    features = np.random.default_rng(0).normal(size=(50, 3))
    weights = fit_logistic(
        features, sigmoid(features @ [2.0, -1.0, 0.0]), np.full(50, 1e6), penalty=1.0
    )
    assert weights == pytest.approx([2, -1, 0], abs=1e-3)


def test_match_offsets_use_code_points(corpus):
    texts = ["", "12", "😀é 1 22 😀333", "x" + " 7" * 3000]
    matches_df = corpus(*texts).select(
        "doc_id", spans.find_matches(col("text"), "[0-9]+").alias("found")
    )
    for doc_id, matches in matches_df.collect():
        expected = [
            (*match.span(), match[0]) for match in re.finditer("[0-9]+", texts[doc_id])
        ]
        assert [match[:3] for match in matches] == expected


def test_mask_spans_merges_overlapping_but_not_adjacent_spans(frame):
    input_spans = [(6, 7, "c"), (1, 5, "a"), (2, 3, "b"), (4, 6, "b")]
    df = frame(
        "text string, marks array<struct<start: int, end: int, kind: string>>",
        ("😀123456é", input_spans),
    )
    assert collect_values(df, spans.mask_spans(col("text"), col("marks"))) == [
        "😀<A><C>é"
    ]
