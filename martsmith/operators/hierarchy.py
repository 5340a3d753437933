"""Root-to-node paths for parent-child hierarchies of any size and depth."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, array_join, coalesce, col, concat, size

from martsmith.operators.frames import alias_columns
from martsmith.operators.joins import lookup
from martsmith.sources.scratch import materialize

# Each pass concatenates this many ancestor chains, so depth d takes about log4(d) passes.
CHAINS_PER_PASS = 4


def build_root_paths(
    nodes: DataFrame, key: str, parent_key: str, label: str, separator: str = "."
) -> DataFrame:
    """Return the ``path`` of labels and ``lineage`` of keys, root first, for every node connected to a root.

    A root has a null parent. Nodes in a cycle, orphaned nodes and their descendants are excluded.
    Uses pointer jumping: each node extends its ancestor chain with the chain of its next ancestor.
    Iteration stops once no complete chain has the maximum length for the current pass. A tree with no node
    at some depth has no deeper nodes, so any chain that is still incomplete can never reach a root.
    """
    chains = nodes.select(
        *alias_columns(
            node=key, above=parent_key, path=array(label), lineage=array(key)
        )
    )
    max_length = 1
    while True:
        extended_chains = chains
        for _ in range(CHAINS_PER_PASS - 1):
            extended_chains = _prepend_ancestor_chain(extended_chains, chains)
        chains = materialize(extended_chains)
        max_length *= CHAINS_PER_PASS
        complete_chains = chains.filter(col("above").isNull())
        if complete_chains.filter(size("lineage") == max_length).isEmpty():
            return complete_chains.select(
                col("node").alias(key),
                array_join("path", separator).alias("path"),
                "lineage",
            )


def _prepend_ancestor_chain(chains: DataFrame, known_chains: DataFrame) -> DataFrame:
    """Prepend the next ancestor's chain to each incomplete chain, dropping chains whose ancestor is missing."""
    ancestors_df = known_chains.select(
        *alias_columns(
            above="node", next_above="above", upper_path="path", upper_lineage="lineage"
        )
    )
    joined_df = lookup(chains, ancestors_df, "above").filter(
        col("above").isNull() | col("upper_lineage").isNotNull()
    )
    return joined_df.select(
        "node",
        *alias_columns(
            above="next_above",
            path=coalesce(concat("upper_path", "path"), "path"),
            lineage=coalesce(concat("upper_lineage", "lineage"), "lineage"),
        ),
    )
