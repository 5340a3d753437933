"""Tests for the inverted multi-index against a brute-force reference."""

from __future__ import annotations

import numpy as np
import pytest

from martsmith.llm import multi_index, queries
from tests.comparison import collect_sorted_rows
from tests.llm.brute_force import top_k_by_inner_product
from tests.llm.made_up import with_clashing_columns

EMBEDDINGS_SCHEMA = "vec_id long, embedding array<double>"


def recall(actual: list[tuple], expected: list[tuple]) -> float:
    """Return the fraction of true neighbours retrieved with an exactly matching score."""
    actual, expected = (
        {(query_id, vec_id, score) for query_id, _, vec_id, score in rows}
        for rows in (actual, expected)
    )
    return len(actual & expected) / len(expected)


def test_traversal_yields_each_cell_once_in_ascending_distance_order():
    rng = np.random.default_rng(0)
    quantiser = multi_index.Quantiser(rng.normal(size=(9, 3)), rng.normal(size=(9, 4)))
    query = rng.normal(size=7)
    assert (
        list(quantiser.traverse(query))
        == np.argsort(np.add.outer(*quantiser.distances(query)), axis=None).tolist()
    )


def test_exhaustive_search_is_exact_with_ties_cell_skew_and_invalid_vectors(frame):
    rng = np.random.default_rng(1)
    vectors = (rng.normal(size=(600, 7)) * rng.uniform(0.2, 3, size=(600, 1))).tolist()
    vectors[::3] = [[3.3] * 7] * 200
    vectors = dict(
        enumerate(
            [
                *vectors,
                None,
                [0.0] * 7,
                [None] * 7,
                [float("nan")] * 7,
                [float("-inf")] * 7,
            ]
        )
    )
    embeddings = frame(
        EMBEDDINGS_SCHEMA,
        *vectors.items(),
        (5, vectors[5]),
        (7, [99.0] * 7),
        (None, [9.0] * 7),
        (700, [9.0]),
    )
    embeddings = with_clashing_columns(embeddings, "cell", "vector", "score")
    index = multi_index.build_index(embeddings)
    neighbours = multi_index.search(
        index,
        embeddings,
        k=5,
        candidates=600,
        max_shard_entries=64,
        queries_per_task=300,
    )
    assert collect_sorted_rows(neighbours) == top_k_by_inner_product(
        vectors, list(vectors), 5
    )


def test_clustered_vectors_reach_high_recall_with_few_candidates(frame):
    rng = np.random.default_rng(2)
    matrix = rng.normal(size=(12, 16))[rng.integers(12, size=6000)] + 0.3 * rng.normal(
        size=(6000, 16)
    )
    vectors = dict(enumerate(matrix.tolist()))
    embeddings = frame(EMBEDDINGS_SCHEMA, *vectors.items())
    result = multi_index.find_nearest_neighbours(
        multi_index.build_index(embeddings), embeddings.filter("vec_id % 20 = 0"), k=10
    )
    true_recall = recall(
        collect_sorted_rows(result.rows),
        top_k_by_inner_product(vectors, list(range(0, 6000, 20)), 10),
    )
    assert result.candidates < 1200 and true_recall > 0.93
    assert result.recall == pytest.approx(true_recall, abs=0.03)


@pytest.mark.parametrize(
    "vectors", [{}, {0: [2.0]}, {0: [2.0], 1: [-1.0], 20: [3.0]}], ids=len
)
def test_tables_smaller_than_k_return_all_candidates(spark, frame, folder_of, vectors):
    report = queries.nearest_embeddings(
        spark, folder_of(embeddings=frame(EMBEDDINGS_SCHEMA, *vectors.items()))
    )
    assert collect_sorted_rows(
        report.drop("measured_recall")
    ) == top_k_by_inner_product(vectors, [0, 20], 20)


def test_vectors_only_match_neighbours_of_the_same_dimension(spark, frame, folder_of):
    rng = np.random.default_rng(3)
    shapes = {0: (18, 6), 20: (9, 4), 40: (1, 3), 61: (2, 5)}
    vector_groups = [
        dict(enumerate(rng.normal(size=shape).tolist(), first_id))
        for first_id, shape in shapes.items()
    ]
    embeddings = frame(
        EMBEDDINGS_SCHEMA,
        *(row for vectors in vector_groups for row in vectors.items()),
        (20, [99.0] * 5),
    )
    expected = [
        row
        for vectors in vector_groups
        for row in top_k_by_inner_product(vectors, [0, 20, 40], 20)
    ]
    actual = collect_sorted_rows(
        queries.nearest_embeddings(spark, folder_of(embeddings=embeddings))
    )
    assert len(actual) == 17 + 8
    assert actual == [(*row, 1.0) for row in expected]


def test_report_meets_recall_target_on_sample_data(spark, medium_data):
    vectors = dict(
        queries.read_table(spark, medium_data, "embeddings")
        .select("vec_id", "embedding")
        .collect()
    )
    expected = top_k_by_inner_product(
        vectors, [vec_id for vec_id in vectors if vec_id % 20 == 0], 20
    )
    actual = collect_sorted_rows(
        queries.nearest_embeddings(spark, medium_data).drop("measured_recall")
    )
    assert [row[:2] for row in actual] == [row[:2] for row in expected]
    assert recall(actual, expected) >= 0.9
