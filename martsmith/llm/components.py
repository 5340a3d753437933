"""Distributed connected components for graphs too large for a single machine."""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, greatest, least, lit

from martsmith.llm.batches import rebatch_by_key
from martsmith.llm.runtime import Batches, CheckpointWorkspace, map_batches
from martsmith.llm.skew import skew_join
from martsmith.operators.frames import explode_records, alias_columns

EDGE_SCHEMA = "node bigint, root bigint"
MAX_EDGES_IN_MEMORY = 500_000


def connected_components(
    edges: DataFrame,
    workspace: CheckpointWorkspace,
    edges_in_memory: int = MAX_EDGES_IN_MEMORY,
) -> DataFrame:
    """Compute connected components from undirected ``(node, root)`` edges.

    Returns one row per non-root node, with the smallest node of its component as ``root``.

    Two steps alternate until every component is a star, which takes O(log^2 n) rounds at worst (Kiveris et al.,
    "Connected Components in MapReduce and Beyond", 2014). Pointer jumping replaces each edge's root with that root's
    smallest neighbour, and each task contracts its local edges into stars. The centre of a very large star is never
    used as a shuffle key.

    The input edges should be checkpointed: a retried task may connect the same nodes with different edges, and
    mixing the output of both attempts could lose connectivity.
    """
    endpoints = [
        {"root": "node", "parent": "root"},
        {"root": "root", "parent": lit(None).cast("bigint")},
    ]
    while True:
        oriented_edges = edges.select(
            *alias_columns(node=greatest("node", "root"), root=least("node", "root"))
        )
        edges_by_node = oriented_edges.repartition("node").sortWithinPartitions("node")
        star_edges = workspace.store(
            map_batches(
                edges_by_node, partial(_contract_edges, edges_in_memory), EDGE_SCHEMA
            )
        )
        vertices = (
            star_edges.select(explode_records(endpoints))
            .groupBy("root")
            .agg(*alias_columns(parent=F.min("parent"), degree=count("*")))
        )
        unconverged = workspace.store(
            vertices.filter(col("parent").isNotNull() & (col("degree") > 1))
        )
        if unconverged.isEmpty():
            return star_edges
        edges = skew_join(star_edges, unconverged, "root", "degree", "left").withColumn(
            "root", coalesce("parent", "root")
        )


def to_star_edges(left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return a minimal edge set with the same connectivity, linking each node to the smallest in its component."""
    nodes, endpoints = np.unique(np.concatenate([left, right]), return_inverse=True)
    left, right = np.split(endpoints, 2)
    root = np.arange(len(nodes))
    while len(left):
        np.minimum.at(root, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(next_root := root[root], root):
            root = next_root
        roots_differ = root[left] != root[right]
        left = root[left[roots_differ]]
        right = root[right[roots_differ]]
    is_non_root = root != np.arange(len(nodes))
    return nodes[is_non_root], nodes[root[is_non_root]]


def _contract_edges(edges_in_memory: int, batches: Batches) -> Batches:
    for edges in rebatch_by_key(batches, "node", edges_in_memory):
        yield pa.record_batch(
            list(to_star_edges(edges["node"].to_numpy(), edges["root"].to_numpy())),
            ["node", "root"],
        )
