"""Tests for SimHash fingerprints and near-duplicate groups against a brute-force reference."""

from __future__ import annotations

import random
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql.functions import col

from martsmith.llm import queries, simhash
from tests.comparison import collect_sorted_rows, collect_values
from tests.llm.brute_force import compute_simhash, cluster_by_simhash
from tests.llm.made_up import BLANK_TEXTS, prose, with_clashing_columns


@pytest.mark.parametrize(
    "text",
    ["", "One", "one\tTWO", "a b c", "a b c d", "É é K K x\x1cy", "a " * 130_000],
    ids=len,
)
def test_fingerprints_match_brute_force(text):
    assert simhash.simhash(text.encode(), 3) == compute_simhash(text)


def test_embedding_encodes_segment_bit_counts(frame):
    fingerprints = np.random.default_rng(0).integers(-(2**63), 2**63, 50).tolist()
    points = collect_values(
        frame("fingerprint long", *fingerprints),
        simhash.segment_counts(col("fingerprint")),
    )
    bit_counts = [
        np.array([(value >> 2 * axis & 3).bit_count() for axis in range(32)])
        for value in fingerprints
    ]
    for i, j in combinations(range(50), 2):
        manhattan_distance = np.abs(bit_counts[i] - bit_counts[j]).sum()
        assert manhattan_distance == ((points[i] ^ points[j]) % 2**64).bit_count()
        assert (
            manhattan_distance
            <= ((fingerprints[i] ^ fingerprints[j]) % 2**64).bit_count()
        )


def test_every_axis_triple_is_excluded_by_at_least_one_grid_mask():
    masks = simhash.grid_masks(3, 3)
    for axes in combinations(range(32), 3):
        assert any(not mask & sum(3 << 2 * axis for axis in axes) for mask in masks)


@pytest.mark.parametrize(
    ("max_distance", "tile_points"), [(3, 512), (3, 8), (5, 64), (0, 512)]
)
def test_groups_match_brute_force_regardless_of_tile_size(
    corpus, max_distance, tile_points
):
    rng = random.Random(0)
    texts = [*BLANK_TEXTS, *[prose(0, 30)] * 100]
    for seed in range(1, 5):
        for _ in range(90):
            edited_words = (
                word if rng.random() > 0.012 else str(rng.random())
                for word in prose(seed, 200).split()
            )
            texts.append(" ".join(edited_words))
    fingerprints = {doc_id: compute_simhash(text) for doc_id, text in enumerate(texts)}
    expected = cluster_by_simhash(fingerprints, max_distance)
    assert max_distance == 0 or 6 < len(set(expected.values())) < len(
        set(fingerprints.values())
    )
    groups = simhash.find_near_duplicate_groups(
        corpus(*texts), max_distance=max_distance, tile_points=tile_points
    )
    assert [
        (doc_id, value % 2**64, root)
        for doc_id, value, root in collect_sorted_rows(groups)
    ] == [(doc_id, value, expected[doc_id]) for doc_id, value in fingerprints.items()]


def test_deduplication_keeps_one_row_per_group(frame):
    rows = [
        (4, "a b c d"),
        (4, "a b c d"),
        (9, "A  b\nc D"),
        (None, "other"),
        (7, None),
        (8, ""),
        (5, "e f g"),
    ]
    docs = with_clashing_columns(
        frame("doc_id long, text string", *rows), "row", "fingerprint", "component_id"
    )
    deduplicated = simhash.drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert collect_sorted_rows(deduplicated, "doc_id", "row") == [
        (4, "row"),
        (5, "row"),
        (7, "row"),
    ]


def test_duplicate_id_tie_break_is_independent_of_row_order(frame):
    rows = [
        (1, "a b c"),
        (1, "x y z"),
        (2, "r s t"),
        (2, "d e f"),
        (3, None),
        (3, "k l m"),
    ]
    deduplicated = simhash.drop_near_duplicates(
        frame("doc_id long, text string", *rows)
    )
    assert collect_sorted_rows(deduplicated) == [
        (1, "x y z"),
        (2, "r s t"),
        (3, "k l m"),
    ]


def test_empty_input_returns_no_groups(corpus):
    assert simhash.find_near_duplicate_groups(corpus()).isEmpty()


def test_report_matches_brute_force(spark, medium_data, sample_texts):
    fingerprints = {
        doc_id: compute_simhash(text) for doc_id, text in sample_texts.items()
    }
    roots = cluster_by_simhash(fingerprints)
    expected = sorted(
        (doc_id, f"{value:016x}", roots[doc_id])
        for doc_id, value in fingerprints.items()
    )
    assert (
        collect_sorted_rows(queries.near_duplicate_texts(spark, medium_data))
        == expected
    )
