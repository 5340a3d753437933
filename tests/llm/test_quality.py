"""Tests for the compression-based quality classifier: held-out accuracy, calibration, and data leakage."""

from __future__ import annotations

import pytest
from pyspark.sql.functions import col, when

from martsmith.llm import quality, queries
from tests.comparison import assert_results_equal, collect_sorted_rows
from tests.llm.made_up import junk, prose, with_clashing_columns

LABELS_SCHEMA = "doc_id long, quality int"


def test_held_out_predictions_are_accurate_and_calibrated(spark, medium_data):
    scored = queries.quality_scores(spark, medium_data).join(
        queries.read_table(spark, medium_data, "labels"), "doc_id"
    )
    held_out = scored.where("held_out").toPandas()
    assert (held_out.predicted == held_out.quality).groupby(
        held_out.quality
    ).mean().min() > 0.85
    assert (
        (held_out.score - held_out.quality) ** 2
    ).mean() < 0.4 * held_out.quality.var()


def test_scores_ignore_held_out_labels_other_columns_and_partitioning(
    spark, small_data, folder_of
):
    docs, labels = (
        queries.read_table(spark, small_data, name) for name in ("documents", "labels")
    )
    flipped_label = when(queries.is_held_out(), 1 - col("quality")).otherwise(
        col("quality")
    )
    modified_data_dir = folder_of(
        documents=with_clashing_columns(
            docs, "lang", "source", "quality", "size"
        ).repartition(5),
        labels=labels.withColumn("quality", flipped_label),
    )
    assert_results_equal(
        queries.quality_scores(spark, modified_data_dir),
        queries.quality_scores(spark, small_data),
    )


def test_filter_scores_full_text_and_returns_passing_rows_unchanged(frame, corpus):
    training_docs = corpus(
        *((prose if seed % 2 else junk)(seed, 30 + 3 * seed) for seed in range(200))
    )
    labels = frame(
        LABELS_SCHEMA,
        *((seed, seed % 2) for seed in range(200)),
        (0, 0),
        (1, None),
        (None, 1),
        (999, 0),
    )
    model = quality.fit_quality_model(training_docs, labels, sample_rows=60)
    clean_text = prose(500, 300)
    text_with_junk_suffix = f"{prose(501, 300)} {junk(502, 100_000)}"
    rows = [
        (1, clean_text),
        (1, clean_text),
        (None, clean_text),
        (2, junk(503, 300)),
        (3, text_with_junk_suffix),
        (4, ""),
        (5, None),
    ]
    docs = with_clashing_columns(
        frame("doc_id long, text string", *rows), "row", "quality_score"
    )
    assert_results_equal(
        quality.filter_by_quality(docs, model), docs.where(col("text") == clean_text)
    )
    assert collect_sorted_rows(
        quality.with_quality_score(docs.where("doc_id > 3"), model), "quality_score"
    ) == [(0.0,), (0.0,)]
    assert quality.with_quality_score(corpus(), model).isEmpty()


@pytest.mark.parametrize(
    ("known", "low", "high"), [([], 0.5, 0.5), ([(0, 1)], 0.5, 1), ([(0, 0)], 0, 0.5)]
)
def test_scores_are_valid_when_training_classes_are_missing(
    frame, corpus, known, low, high
):
    docs = corpus(prose(0, 50), prose(1, 500))
    scored = quality.with_quality_score(
        docs, quality.fit_quality_model(docs, frame(LABELS_SCHEMA, *known))
    )
    assert all(
        low <= score <= high
        for (score,) in collect_sorted_rows(scored, "quality_score")
    )
