"""Tests for source mixing: hand-computed targets, the resulting copy counts, and determinism."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, length

from martsmith.llm import mixing, queries
from tests.comparison import assert_results_equal, collect_sorted_rows
from tests.llm.brute_force import split_words
from tests.llm.made_up import with_clashing_columns

DOCUMENTS_SCHEMA = "doc_id long, text string, source string"
REPEATING_WEIGHTS = mixing.round_robin_weights([5, 2, 1])


def test_redistributes_excess_budget_until_no_source_exceeds_its_cap(frame):
    """Split a budget of 1000 by weights 5, 2, 1, 5, 2. "B" is capped immediately, "a" only after redistribution."""
    sizes = {"B": 10, "a": 60, "z": 900, "é": 0, None: 30}
    docs = frame(
        DOCUMENTS_SCHEMA,
        *((i, "w " * size, source) for i, (source, size) in enumerate(sizes.items())),
    )
    assert collect_sorted_rows(
        mixing.compute_sampling_rates(docs, REPEATING_WEIGHTS),
        "source",
        "weight",
        "target",
    ) == [
        (None, 2, 90),
        ("B", 5, 30),
        ("a", 2, 180),
        ("z", 1, 700),
        ("é", 5, 0),
    ]


def test_sampling_rate_is_stochastically_rounded_to_copy_counts(spark):
    docs = spark.range(30_000).selectExpr(
        "id AS doc_id", "if(id % 5 = 0, 'small', 'large') AS source", "'w' AS text"
    )
    rates = mixing.compute_sampling_rates(
        docs, mixing.weights_by_source({"small": 1, "large": 1})
    )
    copy_distribution = Counter(
        collect_sorted_rows(mixing.with_copy_counts(docs, rates), "source", "copies")
    )
    expected = {
        ("small", 2): 3000,
        ("small", 3): 3000,
        ("large", 0): 9000,
        ("large", 1): 15_000,
    }
    assert dict(copy_distribution) == pytest.approx(expected, rel=0.05)

    assert_results_equal(
        mixing.mix(docs.repartition(5), rates), mixing.mix(docs, rates)
    )
    assert collect_sorted_rows(mixing.mix(docs, rates, seed=1)) != collect_sorted_rows(
        mixing.mix(docs, rates)
    )


def test_selects_best_seed_per_source_without_length_bias(spark):
    docs = spark.range(12_000).selectExpr(
        "id AS doc_id", "nullif(id % 300, 0) AS source", "1 + id % 7 * 100 AS size"
    )
    rates = mixing.compute_sampling_rates(
        docs, mixing.round_robin_weights([1]), col("size"), share=0.3, seeds=[7, 8, 9]
    )

    def compute_errors(seed: int | None) -> dict[int | None, float]:
        abs_error = F.abs(F.sum(col("copies") * col("size")) - F.max("target"))
        return dict(
            mixing.with_copy_counts(docs, rates, seed)
            .groupBy("source")
            .agg(abs_error)
            .collect()
        )

    errors_per_seed = [compute_errors(seed) for seed in (7, 8, 9)]
    assert compute_errors(None) == pytest.approx(
        {
            source: min(errors[source] for errors in errors_per_seed)
            for source in errors_per_seed[0]
        }
    )
    rates_by_size = (
        mixing.with_copy_counts(docs, rates).groupBy("size").avg("copies").collect()
    )
    assert [rate for _, rate in rates_by_size] == pytest.approx([0.3] * 7, abs=0.04)


def test_oversized_budget_caps_every_weighted_source(frame):
    docs = frame(
        DOCUMENTS_SCHEMA, (1, "a b", "x"), (2, "c", None), (3, "d", "unwanted")
    )
    rates = mixing.compute_sampling_rates(
        docs, mixing.weights_by_source({"x": 1, None: 9}), length("text"), share=50
    )
    assert collect_sorted_rows(rates, "source", "target", "rate") == [
        (None, 3, 3),
        ("unwanted", 0, 0),
        ("x", 9, 3),
    ]


def test_handles_duplicate_rows_nulls_long_texts_and_column_name_collisions(frame):
    rows = [
        (1, "a", None),
        (1, "a", None),
        (None, None, None),
        (2, "w " * 200_000, "large"),
        (3, "", "blank"),
    ]
    docs = with_clashing_columns(
        frame(DOCUMENTS_SCHEMA, *rows), "row", "key", "rate", "copies", "weight"
    )
    rates = mixing.compute_sampling_rates(
        docs, mixing.weights_by_source({"large": 0}, others=1)
    )
    mixed = mixing.mix(docs, rates)
    assert mixed.columns == docs.columns
    assert Counter(collect_sorted_rows(mixed, "doc_id", "rate")) == {
        (1, "rate"): 6,
        (None, "rate"): 3,
    }
    assert (
        collect_sorted_rows(mixing.with_copy_counts(docs, rates), "copies", "key")
        == [(0, "key")] * 2 + [(3, "key")] * 3
    )


def test_empty_input_returns_no_rows(frame):
    assert mixing.mix(
        frame(DOCUMENTS_SCHEMA),
        mixing.compute_sampling_rates(frame(DOCUMENTS_SCHEMA), REPEATING_WEIGHTS),
    ).isEmpty()


def test_report_preserves_corpus_size_and_approximates_source_targets(
    spark, medium_data, sample_texts
):
    report = queries.source_mix(spark, medium_data).toPandas()
    assert dict(zip(report.doc_id, report["size"])) == {
        doc_id: len(split_words(text)) for doc_id, text in sample_texts.items()
    }
    assert report.groupby("source").target.first().sum() == pytest.approx(
        report["size"].sum()
    )
    assert (report.taken <= 3 * report["size"]).all()
    for _, rows in report.groupby("source"):
        extra_copy_prob = rows.target.iloc[0] / rows["size"].sum() % 1
        stddev = (
            extra_copy_prob * (1 - extra_copy_prob) * (rows["size"] ** 2).sum()
        ) ** 0.5
        assert abs(rows.taken.sum() - rows.target.iloc[0]) <= 4 * stddev + 1e-6
        assert rows.taken.sum() == pytest.approx(rows.target.iloc[0], rel=0.05)
