"""Compare root paths against a pure Python reference implementation that follows parent links."""

from __future__ import annotations

import random

import pytest

from martsmith.operators.hierarchy import build_root_paths
from tests.comparison import collect_sorted_rows


def traverse_hierarchy(parents: dict[int, int | None]) -> list[tuple]:
    root_paths = []
    for node in sorted(parents):
        path = [node]
        while parents[path[0]] in parents and len(path) <= len(parents):
            path.insert(0, parents[path[0]])
        if parents[path[0]] is None:
            root_paths.append((node, ".".join(f"n{node_id}" for node_id in path), path))
    return root_paths


def make_chain(depth: int) -> dict[int, int | None]:
    return {node: node + 1 if node < depth else None for node in range(1, depth + 1)}


def make_random_hierarchy(seed: int) -> dict[int, int | None]:
    rng = random.Random(seed)
    return {
        node: None if rng.random() < 0.02 else rng.randrange(205) for node in range(200)
    }


HIERARCHY_CASES = {
    "empty": {},
    "only rings": {1: 2, 2: 1, 3: 3, 4: 1},
    "exactly one pass deep": make_chain(4),
    "exactly two passes deep": make_chain(16),
    "very deep beside a ring": make_chain(130) | {-1: -2, -2: -1},
    "random with rings and missing parents": make_random_hierarchy(4),
}


@pytest.mark.parametrize("shape", HIERARCHY_CASES)
def test_root_paths_match_reference_implementation(frame, shape):
    parents = HIERARCHY_CASES[shape]
    nodes = frame(
        "id int, parent int, code string",
        *((node, parent, f"n{node}") for node, parent in parents.items()),
    )
    assert collect_sorted_rows(
        build_root_paths(nodes, "id", "parent", "code")
    ) == traverse_hierarchy(parents)
