"""Tests for near-duplicate vector detection against a brute-force reference."""

from __future__ import annotations

import numpy as np
import pytest

from martsmith.llm import queries
from martsmith.llm.neighbour_descent import DescentConfig, find_near_duplicate_vectors
from tests.comparison import collect_sorted_rows
from tests.llm.brute_force import cluster_by_cosine
from tests.llm.made_up import with_clashing_columns

EMBEDDINGS_SCHEMA = "vec_id long, embedding array<double>, label int"


def generate_cluster(
    rng: np.random.Generator, centre: np.ndarray, count: int, stddev: float
) -> list[list[float]]:
    return (centre + stddev * rng.normal(size=(count, len(centre)))).tolist()


def test_pairs_chains_dense_clusters_and_invalid_vectors_match_brute_force(
    spark, frame, folder_of
):
    """The two dense clusters far exceed the neighbour list size, so no list would contain the edges between them."""
    rng = np.random.default_rng(0)
    centres = rng.normal(size=(700, 32))
    vectors = centres.tolist() + [centres[0].tolist()] * 300
    for centre in centres[1:60]:
        vectors += generate_cluster(rng, centre, int(rng.integers(1, 9)), 0.27)
    vectors += generate_cluster(rng, centres[60], 600, 0.02) + generate_cluster(
        rng, centres[60] + 0.25 * centres[61], 60, 0.02
    )
    vectors += generate_cluster(rng, centres[62], 150, 0.3)
    vectors += [
        (np.cos(angle) * centres[63] + np.sin(angle) * centres[64]).tolist()
        for angle in np.arange(0, 3, 0.25)
    ]
    ids = rng.permutation(len(vectors)).tolist()
    rows = [
        (vec_id, vector, int(vec_id % 10 == 0)) for vec_id, vector in zip(ids, vectors)
    ]
    edge_cases = [
        None,
        [],
        [0.0] * 32,
        [0.0] * 32,
        [None] + [1.0] * 31,
        [np.nan] * 32,
        [np.inf] * 32,
        [1.0],
        [2.0],
    ]
    rows += [(5000 + i, vector, 0) for i, vector in enumerate(edge_cases)] + [
        (6000 + i, vectors[0], None) for i in range(2)
    ]

    report = queries.near_duplicate_embeddings(
        spark, folder_of(embeddings=frame(EMBEDDINGS_SCHEMA, *rows))
    )
    assert collect_sorted_rows(report.drop("audited_recall")) == cluster_by_cosine(
        rows, 0.93
    )
    assert report.first().audited_recall >= 0.995


def test_single_edge_merges_two_large_clusters(frame):
    """Each label has two clusters, with one vector in each rotated just enough for that pair to meet the threshold."""
    rng, angle_offset, vectors = np.random.default_rng(2), 0.002, []
    separation = np.arccos(0.93) + 1.5 * angle_offset
    for _ in range(2):
        angles = np.array(
            [0.0] * 399
            + [angle_offset]
            + [separation] * 399
            + [separation - angle_offset]
        )
        vectors += np.column_stack(
            [np.cos(angles), np.sin(angles), 1e-4 * rng.normal(size=(800, 30))]
        ).tolist()
    rows = [(vec_id, vector, vec_id // 800) for vec_id, vector in enumerate(vectors)]
    actual = collect_sorted_rows(
        find_near_duplicate_vectors(frame(EMBEDDINGS_SCHEMA, *rows), "label").groups
    )
    assert [
        vec_id for vec_id, _, _, is_representative in actual if is_representative
    ] == [0, 800]
    assert [vec_id for vec_id, n_links, _, _ in actual if n_links == 400] == [
        399,
        799,
        1199,
        1599,
    ]
    assert actual == cluster_by_cosine(rows, 0.93)


def test_refinement_improves_recall_and_audit_warns_below_target(frame):
    points = np.random.default_rng(1).normal(size=(900, 5)).tolist()
    embeddings = frame(
        EMBEDDINGS_SCHEMA, *((vec_id, point, 0) for vec_id, point in enumerate(points))
    )
    low_recall_params = {"projections_per_round": 1, "leaf_size": 4, "min_rounds": 1}
    with pytest.warns(UserWarning, match="audited links"):
        single_round = find_near_duplicate_vectors(
            embeddings, descent=DescentConfig(max_rounds=1, **low_recall_params)
        )
    converged = find_near_duplicate_vectors(
        embeddings, descent=DescentConfig(target_recall=0.97, **low_recall_params)
    )
    assert (
        single_round.recall < 0.8 and converged.recall >= 0.97 and converged.rounds < 12
    )


def test_dense_cluster_does_not_inflate_audited_recall(frame):
    rng = np.random.default_rng(3)
    paired_vectors = [
        vector
        for centre in rng.normal(size=(400, 32))
        for vector in generate_cluster(rng, centre, 2, 0.22)
    ]
    rows = [(vec_id, vector, 0) for vec_id, vector in enumerate(paired_vectors)]
    rows += [
        (1000 + i, vector, 1)
        for i, vector in enumerate(
            generate_cluster(rng, rng.normal(size=32), 800, 0.02)
        )
    ]
    single_round_config = DescentConfig(
        projections_per_round=1,
        leaf_size=32,
        min_rounds=1,
        max_rounds=1,
        target_recall=0.95,
    )
    with pytest.warns(UserWarning, match="audited links"):
        result = find_near_duplicate_vectors(
            frame(EMBEDDINGS_SCHEMA, *rows), "label", single_round_config
        )
    n_detected_links, n_true_links = (
        sum(row[1] for row in groups[:800])
        for groups in (
            collect_sorted_rows(result.groups),
            cluster_by_cosine(rows, 0.93),
        )
    )
    assert result.recall == pytest.approx(n_detected_links / n_true_links)


def test_audit_detects_split_component(frame, monkeypatch):
    cluster = generate_cluster(np.random.default_rng(4), np.ones(8), 40, 0.01)
    embeddings = frame(
        EMBEDDINGS_SCHEMA,
        *((vec_id, vector, 0) for vec_id, vector in enumerate(cluster)),
    )
    split_components = frame(
        "node long, root long", *((node, node % 2) for node in range(2, 40))
    )
    monkeypatch.setattr(
        "martsmith.llm.neighbour_descent.connected_components",
        lambda *_: split_components,
    )
    with pytest.warns(UserWarning, match="audited links"):
        result = find_near_duplicate_vectors(
            embeddings, descent=DescentConfig(min_rounds=1, max_rounds=1)
        )
    assert result.recall == pytest.approx(19 / 39)


def test_handles_duplicate_rows_null_ids_extreme_magnitudes_and_column_name_collisions(
    frame,
):
    rows = [
        *[(1, [1e200, 0.0], 0)] * 2,
        (2, [1e-200, 0.0], 0),
        (None, [1.0, 0.0], 0),
        (3, [0.0, 1.0], 0),
    ]
    rows += [(4, [1.0, 0.0], 0), (4, [-1.0, 0.0], 0)]
    embeddings = with_clashing_columns(
        frame(EMBEDDINGS_SCHEMA, *rows), "block", "vector", "node", "component_id"
    )
    assert collect_sorted_rows(
        find_near_duplicate_vectors(
            embeddings, "label", DescentConfig(min_rounds=1)
        ).groups
    ) == [
        (None, 0, None, True),
        *[(1, 1, 1, True)] * 2,
        (2, 1, 1, False),
        (3, 0, 3, True),
        *[(4, 0, 4, True)] * 2,
    ]


def test_empty_input_returns_no_groups(frame):
    result = find_near_duplicate_vectors(
        frame(EMBEDDINGS_SCHEMA), descent=DescentConfig(min_rounds=1)
    )
    assert result.groups.isEmpty() and result.recall == 1
