"""Near-duplicate vector detection using NN-descent (Dong, Charikar and Li, 2011).

Each vector keeps a short list of its nearest known neighbours. Each round compares a vector's neighbours with each
other, and also compares vectors that sort close together under new random projections. The projections initialise
the graph and help it escape local optima. A link is a pair whose cosine similarity meets the threshold; a list that
contains only links is saturated and its capacity doubles. Iteration stops once the links converge and a brute-force
audit of sampled vectors confirms the recall.

Neighbour lists are capped, so large near-duplicate clusters cannot inflate rows or tasks. Vectors still saturated at
the cap are compared, in tiles, with their entire component and with every outside vector that the triangle inequality
cannot prune. This gives exact link counts for those vectors and merges the components they connect.
"""

from __future__ import annotations

import warnings
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    desc,
    explode,
    first,
    greatest,
    inline,
    least,
    lit,
    log2,
    min_by,
    nth_value,
    pmod,
    posexplode,
    row_number,
    sequence,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from martsmith.llm.batches import positions_in_runs, find_run_starts, rebatch_by_key
from martsmith.llm.components import to_star_edges, connected_components
from martsmith.llm.runtime import (
    Batches,
    CheckpointWorkspace,
    make_arrow_udf,
    map_batches,
    map_cogroups,
)
from martsmith.llm.skew import skew_join
from martsmith.llm.vectors import to_unit_vectors, is_valid_vector, deduplicate_by_id
from martsmith.operators.frames import explode_records, alias_columns, union_all
from martsmith.sources.scratch import materialize

# Bridge edges are not neighbour list entries. They only record connectivity, regardless of which links fit in the lists.
_EDGE_SCHEMA = "node bigint, other bigint, cosine double, bridge boolean"
# ``links`` includes exact duplicates of linked vectors. ``root`` identifies another component that the node links to.
_LINK_COUNT_SCHEMA = "node bigint, links bigint, distinct_links bigint, root bigint"
_SIGNATURE_BITS = 32
_BATCH_ROWS = 5000
_MAX_BROADCAST_CENTRES = 2000
# In radians; well above the rounding error of arccos near 1.
_ANGLE_TOLERANCE = 1e-5


@dataclass(frozen=True)
class DescentConfig:
    """Similarity threshold and search parameters for NN-descent."""

    threshold: float = 0.93
    neighbours: int = 6
    max_neighbours: int = 24
    projections_per_round: int = 6
    leaf_size: int = 64
    min_rounds: int = 2
    max_rounds: int = 40
    target_recall: float = 0.995
    audit_size: int = 1000
    tile_size: int = 512
    seed: int = 0


class NearDuplicateResult(NamedTuple):
    """Near-duplicate groups, link recall on the audit sample, and the number of refinement rounds.

    Saturated and unsaturated vectors are audited separately, and ``recall`` is the lower of the two estimates.
    """

    groups: DataFrame
    recall: float
    rounds: int


def find_near_duplicate_vectors(
    vectors: DataFrame,
    within: str | None = None,
    descent: DescentConfig = DescentConfig(),
) -> NearDuplicateResult:
    """Group near-duplicate vectors into connected components.

    ``groups`` has one row per input row: ``vec_id``, ``n_links``, ``component_id`` (the smallest reachable id) and
    ``kept``.

    Two vectors are linked if their double-precision cosine similarity meets the threshold and they have the same
    dimension and the same value in the ``within`` column. A row has no links if that column or its id is null, or if
    its vector is null, zero, or contains a null or non-finite value. Identical vectors share one graph node. Rows with
    the same id all use the valid vector that sorts first and get the same result. Warns if recall is still below the
    target after the last round.
    """
    blocking_key = lit(0) if within is None else col(within)
    valid_vectors = vectors.filter(is_valid_vector() & blocking_key.isNotNull()).select(
        *alias_columns(
            vec_id=col("vec_id").cast("bigint"),
            vector="embedding",
            block=xxhash64(blocking_key, F.size("embedding")),
        )
    )
    content_hash = struct(
        *alias_columns(
            first=xxhash64("block", "vector"), second=xxhash64("vector", "block")
        )
    )
    with CheckpointWorkspace() as workspace:
        valid_vectors = workspace.store(
            deduplicate_by_id(valid_vectors).withColumn("content", content_hash)
        )
        aggregations = alias_columns(
            node=F.min("vec_id"),
            copies=count("*"),
            block=first("block"),
            vector=first("vector"),
        )
        points = workspace.store(valid_vectors.groupBy("content").agg(*aggregations))
        assignments, recall, rounds = _run_nn_descent(points, descent, workspace)
        assigned_ids = skew_join(
            valid_vectors.select("vec_id", "content"), assignments, "content", "copies"
        )
        groups = vectors.select("vec_id").join(assigned_ids, "vec_id", "left")
        component = coalesce("component_id", "vec_id")
        is_representative = component.eqNullSafe(col("vec_id"))
        columns = alias_columns(
            n_links=zeroifnull("n_links"),
            component_id=component,
            kept=is_representative,
        )
        return NearDuplicateResult(
            materialize(groups.select("vec_id", *columns)), recall, rounds
        )


def _run_nn_descent(
    distinct_points: DataFrame, descent: DescentConfig, workspace: CheckpointWorkspace
) -> tuple[DataFrame, float, int]:
    points = distinct_points.select("node", "block", "vector")
    initial_edges = _projection_join(points.withColumn("floor", lit(-1.0)), descent, 0)
    graph = workspace.store(
        _select_top_edges(initial_edges.withColumn("fresh", lit(True)), descent)
    )
    rounds = 0
    while True:
        rounds += 1
        with CheckpointWorkspace() as temp_workspace:
            members = points.join(
                _sample_neighbourhoods(graph, descent, rounds), "node", "left"
            )
            members = temp_workspace.store(members.fillna(-1.0, "floor"))
            candidate_edges = union_all(
                [
                    _neighbour_join(members, descent),
                    _projection_join(members, descent, rounds),
                ]
            )
            existing_edges = graph.select(
                "node", "other", "cosine", "bridge", lit(False).alias("fresh")
            )
            graph = workspace.store(
                _select_top_edges(
                    existing_edges.unionByName(
                        candidate_edges.withColumn("fresh", lit(True))
                    ),
                    descent,
                )
            )
        unsaturated_links = _filter_links(graph, descent).filter(~col("saturated"))
        link_count, new_link_count = unsaturated_links.agg(
            count("*"), count_if("fresh")
        ).first()
        converged = (
            rounds >= descent.min_rounds
            and new_link_count <= (1 - descent.target_recall) * link_count
        )
        if converged or rounds >= descent.max_rounds:
            with CheckpointWorkspace() as temp_workspace:
                assignments = workspace.store(
                    _assign_components(distinct_points, graph, descent, temp_workspace)
                )
            recall = _estimate_recall(points, assignments, descent, rounds)
            if recall >= descent.target_recall:
                return assignments, recall, rounds
            if rounds >= descent.max_rounds:
                warnings.warn(
                    f"only {recall:.1%} of the audited links were found in {rounds} rounds",
                    stacklevel=3,
                )
                return assignments, recall, rounds


def _filter_links(graph: DataFrame, descent: DescentConfig) -> DataFrame:
    return graph.filter(~col("bridge") & (col("cosine") >= descent.threshold))


def _select_top_edges(edges: DataFrame, descent: DescentConfig) -> DataFrame:
    """Keep each node's nearest neighbours and bridges, and compute ``floor``, the minimum cosine for new candidates.

    List capacity doubles until it exceeds the node's link count, up to ``max_neighbours``.
    """
    edges = edges.repartition("node").groupBy("node", "other", "bridge")
    edges = edges.agg(*alias_columns(cosine=F.max("cosine"), fresh=F.min("fresh")))
    rank_window = Window.partitionBy("node", "bridge").orderBy(desc("cosine"), "other")
    full_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    link_count = count_if(col("cosine") >= descent.threshold).over(full_window)
    kth_cosine = nth_value("cosine", descent.neighbours).over(full_window)
    ranked = edges.withColumns(
        {
            "rank": row_number().over(rank_window),
            "links": link_count,
            "floor": kth_cosine,
        }
    )
    doublings = greatest(lit(0), ceil(log2((col("links") + 1) / descent.neighbours)))
    capacity = least(
        descent.neighbours * F.pow(lit(2), doublings), lit(descent.max_neighbours)
    )
    min_cosine = least(coalesce("floor", lit(-1.0)), lit(descent.threshold))
    top_edges = ranked.filter(col("bridge") | (col("rank") <= capacity))
    return top_edges.select(
        *edges.columns,
        *alias_columns(
            floor=min_cosine, saturated=col("links") >= descent.max_neighbours
        ),
    )


def _sample_neighbourhoods(
    graph: DataFrame, descent: DescentConfig, round_number: int
) -> DataFrame:
    """Return each node's ``floor`` and ``pivots``, its forward and reverse neighbours in this round's edge sample."""
    sample_window = Window.partitionBy("other").orderBy(
        desc("fresh"), xxhash64("node", "other", lit(round_number))
    )
    edges = graph.filter(~col("bridge")).withColumn(
        "turn", row_number().over(sample_window)
    )
    edge_directions = [
        {"node": "node", "pivot": "other", "floor": "floor"},
        {"node": "other", "pivot": "node", "floor": lit(None).cast("double")},
    ]
    endpoints = edges.filter(col("turn") <= descent.max_neighbours).select(
        "fresh", explode_records(edge_directions)
    )
    return endpoints.groupBy("node").agg(
        *alias_columns(
            floor=F.max("floor"), pivots=collect_set(struct("pivot", "fresh"))
        )
    )


def _neighbour_join(members: DataFrame, descent: DescentConfig) -> DataFrame:
    """Generate candidate edges by comparing each pivot's neighbours pairwise."""
    partitioned = members.select(
        "node", "vector", "floor", inline("pivots")
    ).repartition("pivot")
    # Sort deterministically so that a retried task produces the same candidates.
    sorted_members = partitioned.sortWithinPartitions("pivot", "node", "fresh")
    return map_batches(
        sorted_members, partial(_compare_neighbours, descent), _EDGE_SCHEMA
    )


def _projection_join(
    members: DataFrame, descent: DescentConfig, round_number: int
) -> DataFrame:
    """Generate candidate edges by comparing vectors that sort close together by random projection signature.

    Range partitioning with a tie-breaker avoids skew even when many vectors share a signature.
    """
    signatures_udf = make_arrow_udf(
        members.sparkSession,
        partial(_compute_signatures, descent, round_number),
        "array<bigint>",
    )
    projected = members.select(
        "node", "block", "vector", "floor", signatures_udf("vector").alias("signatures")
    )
    projected = projected.select(
        "*", posexplode("signatures").alias("projection", "signature")
    ).drop("signatures")
    projected = projected.withColumn(
        "block", xxhash64("block", "projection", lit(round_number))
    )
    sort_keys = ["block", "signature", xxhash64("node", "block")]
    sorted_members = projected.repartitionByRange(*sort_keys).sortWithinPartitions(
        *sort_keys
    )
    return map_batches(sorted_members, partial(_compare_leaves, descent), _EDGE_SCHEMA)


def _estimate_recall(
    points: DataFrame, assignments: DataFrame, descent: DescentConfig, round_number: int
) -> float:
    """Estimate the fraction of true links that ``assignments`` counts and places within a single component.

    Each round draws new, separate samples of saturated and unsaturated vectors. The lower recall is returned.
    """
    saturated_count, unsaturated_count = assignments.agg(
        count_if("saturated"), count_if(~col("saturated"))
    ).first()
    stratum_size = when(col("saturated"), max(saturated_count, 1)).otherwise(
        max(unsaturated_count, 1)
    )
    is_sampled = (
        pmod(xxhash64("node", lit(round_number)), stratum_size) < descent.audit_size
    )
    audit_tile = partial(_audit_tile, descent.threshold)
    schema = "node bigint, expected bigint, together bigint"
    with CheckpointWorkspace() as temp_workspace:
        assigned_points = temp_workspace.store(
            points.join(assignments.select("node", "saturated", "component_id"), "node")
        )
        ground_truth = _compare_in_tiles(
            assigned_points.filter(is_sampled),
            assigned_points,
            audit_tile,
            schema,
            descent,
            temp_workspace,
        )
        ground_truth = ground_truth.groupBy("node").agg(
            *alias_columns(expected=F.sum("expected"), together=F.sum("together"))
        )
        recall = F.sum(least("distinct_links", "together")) / F.sum("expected")
        stratum_recalls = (
            ground_truth.join(assignments, "node")
            .groupBy("saturated")
            .agg(recall.alias("recall"))
            .collect()
        )
    return min((row.recall for row in stratum_recalls), default=1.0)


def _assign_components(
    points: DataFrame,
    graph: DataFrame,
    descent: DescentConfig,
    workspace: CheckpointWorkspace,
) -> DataFrame:
    """Compute ``n_links``, ``component_id``, ``distinct_links`` and ``saturated`` for each distinct vector."""
    roots = connected_components(
        graph.filter("bridge").select("node", col("other").alias("root")), workspace
    )
    neighbour_lists = (
        _filter_links(graph, descent)
        .groupBy("node")
        .agg(*alias_columns(asks=F.max("saturated"), others=collect_list("other")))
    )
    assigned_points = (
        points.join(roots, "node", "left")
        .join(neighbour_lists, "node", "left")
        .fillna(False, "asks")
    )
    assigned_points = workspace.store(
        assigned_points.withColumn("component", coalesce("root", "node")).drop("root")
    )
    tile_counts = workspace.store(
        _count_exact_links(assigned_points, descent, workspace)
    )
    bridges = tile_counts.filter(col("root").isNotNull()).select("node", "root")
    if not bridges.isEmpty():
        roots = connected_components(roots.unionByName(bridges), workspace)
    # Links with a saturated endpoint are counted exactly. The rest come from the neighbour lists, which store both directions.
    exact_counts = tile_counts.groupBy("node").agg(
        *alias_columns(links=F.sum("links"), distinct_links=F.sum("distinct_links"))
    )
    neighbour_counts = assigned_points.filter(~col("asks")).select(
        explode("others").alias("node"), "copies"
    )
    neighbour_counts = neighbour_counts.groupBy("node").agg(
        *alias_columns(listed=F.sum("copies"), distinct_listed=count("*"))
    )
    n_links = (
        col("copies")
        - 1
        + zeroifnull("links")
        + when(col("asks"), 0).otherwise(zeroifnull("listed"))
    )
    assignments = (
        assigned_points.join(exact_counts, "node", "left")
        .join(neighbour_counts, "node", "left")
        .join(roots, "node", "left")
    )
    distinct_links = zeroifnull("distinct_links") + when(col("asks"), 0).otherwise(
        zeroifnull("distinct_listed")
    )
    columns = alias_columns(
        n_links=n_links,
        component_id=coalesce("root", "node"),
        distinct_links=distinct_links,
        saturated="asks",
    )
    return assignments.select("node", "content", "copies", *columns)


def _find_cross_component_candidates(
    assigned_points: DataFrame, descent: DescentConfig, workspace: CheckpointWorkspace
) -> DataFrame:
    """Pair each point with every other component whose saturated vectors it may link to, stored in ``block``.

    A component's saturated vectors lie within an angular ``radius`` of one of them, the ``centre``. By the triangle
    inequality, a point farther from the centre than the radius plus the threshold angle cannot link to any of them.
    """
    saturated = assigned_points.filter("asks")
    aggregations = alias_columns(
        block=first("block"), centre=min_by("vector", "node"), members=count("*")
    )
    centres = workspace.store(saturated.groupBy("component").agg(*aggregations))
    members = saturated.select("component", "vector")
    members = skew_join(
        members, centres, "component", "members", hot_keys=_MAX_BROADCAST_CENTRES
    )
    angle_udf = make_arrow_udf(
        assigned_points.sparkSession, _angles_to_centres, "double"
    )
    radii = members.groupBy("component").agg(
        F.max(angle_udf("vector", "centre")).alias("radius")
    )
    balls = workspace.store(
        centres.join(radii, "component").withColumnRenamed("component", "node")
    )
    points = assigned_points.select("block", "node", "vector", "component")
    find_candidates = partial(_find_tile_candidates, descent.threshold)
    candidates = _compare_in_tiles(
        balls, points, find_candidates, "node bigint, block bigint", descent, workspace
    )
    return assigned_points.drop("block").join(candidates, "node")


def _count_exact_links(
    assigned_points: DataFrame, descent: DescentConfig, workspace: CheckpointWorkspace
) -> DataFrame:
    """Count all links of saturated points (``asks``) per tile at both endpoints, and report cross-component bridges."""
    columns = ["block", "node", "vector", "copies", "asks", "component"]
    members = assigned_points.withColumn("block", col("component")).select(*columns)
    candidates = members.union(
        workspace.store(
            _find_cross_component_candidates(
                assigned_points, descent, workspace
            ).select(*columns)
        )
    )
    count_tile = partial(_count_tile_links, descent.threshold)
    return _compare_in_tiles(
        members.filter("asks"),
        candidates,
        count_tile,
        _LINK_COUNT_SCHEMA,
        descent,
        workspace,
    )


def _compare_in_tiles(
    askers: DataFrame,
    points: DataFrame,
    compare: Callable[[pa.Table, pa.Table], pa.Table],
    schema: str,
    descent: DescentConfig,
    workspace: CheckpointWorkspace,
) -> DataFrame:
    """Apply ``compare`` to bounded-size tiles, pairing each query row in ``askers`` once with each point in its ``block``."""
    query_counts = askers.groupBy("block").agg(count("*").alias("asking"))
    block_sizes = workspace.store(
        points.groupBy("block")
        .agg(count("*").alias("size"))
        .join(query_counts, "block")
    )

    def assign_tiles(df: DataFrame, count_col: str, other_count_col: str) -> DataFrame:
        num_tiles, num_other_tiles = (
            ceil(col(name) / descent.tile_size) for name in (count_col, other_count_col)
        )
        tile_id = pmod(xxhash64("node"), num_tiles)
        other_tile_ids = explode(sequence(lit(0), num_other_tiles - 1))
        with_sizes = skew_join(df, block_sizes, "block", count_col)
        return with_sizes.select(
            *df.columns,
            tile_id.alias(f"{count_col}_tile"),
            other_tile_ids.alias(f"{other_count_col}_tile"),
        )

    sides = assign_tiles(askers, "asking", "size"), assign_tiles(
        points, "size", "asking"
    )
    return map_cogroups(*sides, ["block", "asking_tile", "size_tile"], compare, schema)


def _compute_signatures(
    descent: DescentConfig, round_number: int, vectors: pa.Array
) -> pa.Array:
    unit_vectors = to_unit_vectors(vectors)
    num_projections = descent.projections_per_round
    rng = np.random.default_rng([descent.seed, round_number])
    signs = (
        unit_vectors
        @ rng.standard_normal(
            (unit_vectors.shape[1], num_projections * _SIGNATURE_BITS)
        )
        > 0
    )
    signatures = signs.reshape(-1, _SIGNATURE_BITS) @ (1 << np.arange(_SIGNATURE_BITS))
    return pa.ListArray.from_arrays(
        np.arange(len(vectors) + 1, dtype=np.int32) * num_projections, signatures
    )


def _compare_leaves(descent: DescentConfig, batches: Batches) -> Batches:
    for batch in batches:
        starts = np.flatnonzero(
            positions_in_runs(batch["block"].to_numpy()) % descent.leaf_size == 0
        )
        yield from _generate_candidate_edges(
            batch, starts, np.ones(len(batch), bool), descent
        )


def _compare_neighbours(descent: DescentConfig, batches: Batches) -> Batches:
    for members in rebatch_by_key(batches, "pivot", _BATCH_ROWS):
        yield from _generate_candidate_edges(
            members,
            find_run_starts(members["pivot"].to_numpy()),
            members["fresh"].to_numpy(),
            descent,
        )


def _generate_candidate_edges(
    members: pa.RecordBatch | pa.Table,
    starts: np.ndarray,
    is_new: np.ndarray,
    descent: DescentConfig,
) -> Batches:
    """Compare members pairwise within the small groups that begin at ``starts``.

    Pairs in which neither member is new have already been compared and are skipped. Yields each member's top
    candidates that qualify for its neighbour list, plus bridge edges that span all links found.
    """
    nodes = members["node"].to_numpy()
    min_cosines = members["floor"].to_numpy()
    unit_vectors = to_unit_vectors(members["vector"])
    sizes = np.diff(starts, append=len(nodes))
    candidates = []
    links = []
    for size in np.unique(sizes[sizes > 1]):
        rows = starts[sizes == size, None] + np.arange(size)
        cosines = unit_vectors[rows] @ unit_vectors[rows].transpose(0, 2, 1)
        src, dst = np.broadcast_arrays(nodes[rows][:, :, None], nodes[rows][:, None, :])
        cosines[
            (src == dst) | ~(is_new[rows][:, :, None] | is_new[rows][:, None, :])
        ] = -np.inf
        sorted_cosines, linked = np.sort(cosines), cosines >= descent.threshold
        link_cutoff, non_link_cutoff = (
            sorted_cosines[..., -min(n, size), None]
            for n in (descent.max_neighbours, descent.neighbours)
        )
        is_candidate = (cosines >= np.where(linked, link_cutoff, non_link_cutoff)) & (
            cosines >= min_cosines[rows][:, :, None]
        )
        candidates.append((src[is_candidate], dst[is_candidate], cosines[is_candidate]))
        links.append((src[linked], dst[linked]))
    if candidates:
        yield _edges(*map(np.concatenate, zip(*candidates)), bridge=False)
        endpoints, roots = to_star_edges(*map(np.concatenate, zip(*links)))
        yield _edges(endpoints, roots, np.ones(len(endpoints)), bridge=True)


def _edges(
    src: np.ndarray, dst: np.ndarray, cosines: np.ndarray, bridge: bool
) -> pa.RecordBatch:
    return pa.record_batch(
        {
            "node": src,
            "other": dst,
            "cosine": cosines,
            "bridge": np.full(len(src), bridge),
        }
    )


def _cosines_to_angles(cosines: np.ndarray | float) -> np.ndarray:
    return np.arccos(np.clip(cosines, -1, 1))


def _angles_to_centres(vectors: pa.Array, centres: pa.Array) -> pa.Array:
    return pa.array(
        _cosines_to_angles(
            (to_unit_vectors(vectors) * to_unit_vectors(centres)).sum(axis=1)
        )
    )


def _find_tile_candidates(
    threshold: float, balls: pa.Table, points: pa.Table
) -> pa.Table:
    if not len(balls) or not len(points):
        return pa.table({})
    components = balls["node"].to_numpy()
    max_angles = (
        balls["radius"].to_numpy() + _cosines_to_angles(threshold) + _ANGLE_TOLERANCE
    )
    angles = _cosines_to_angles(
        to_unit_vectors(balls["centre"]) @ to_unit_vectors(points["vector"]).T
    )
    ball_idx, point_idx = np.nonzero(
        (angles <= max_angles[:, None])
        & (components[:, None] != points["component"].to_numpy())
    )
    return pa.table(
        {"node": points["node"].to_numpy()[point_idx], "block": components[ball_idx]}
    )


def _compute_link_matrix(
    threshold: float, askers: pa.Table, points: pa.Table
) -> np.ndarray:
    cosines = to_unit_vectors(askers["vector"]) @ to_unit_vectors(points["vector"]).T
    return (cosines >= threshold) & (
        askers["node"].to_numpy()[:, None] != points["node"].to_numpy()
    )


def _count_tile_links(threshold: float, askers: pa.Table, points: pa.Table) -> pa.Table:
    """Count links in one tile, whose query rows (``askers``) all belong to the same component.

    A saturated point (``asks``) is counted only in tiles where it is a query row.
    """
    if not len(askers) or not len(points):
        return pa.table({})
    linked = _compute_link_matrix(threshold, askers, points)
    component = askers["component"][0].as_py()
    linked_to_unsaturated = linked & ~points["asks"].to_numpy()
    nodes = np.concatenate([side["node"].to_numpy() for side in (askers, points)])
    link_counts = np.concatenate(
        [
            linked @ points["copies"].to_numpy(),
            askers["copies"].to_numpy() @ linked_to_unsaturated,
        ]
    )
    distinct_counts = np.concatenate(
        [linked.sum(axis=1), linked_to_unsaturated.sum(axis=0)]
    )
    has_bridge = np.pad(
        linked.any(axis=0) & (points["component"].to_numpy() != component),
        (len(askers), 0),
    )
    roots = pa.array(np.full(len(nodes), component), mask=~has_bridge)
    counts = pa.table(
        {
            "node": nodes,
            "links": link_counts,
            "distinct_links": distinct_counts,
            "root": roots,
        }
    )
    return counts.filter((link_counts > 0) | has_bridge)


def _audit_tile(threshold: float, askers: pa.Table, points: pa.Table) -> pa.Table:
    if not len(askers) or not len(points):
        return pa.table({})
    linked = _compute_link_matrix(threshold, askers, points)
    linked_in_component = linked & (
        askers["component_id"].to_numpy()[:, None] == points["component_id"].to_numpy()
    )
    counts = pa.table(
        {
            "node": askers["node"],
            "expected": linked.sum(axis=1),
            "together": linked_in_component.sum(axis=1),
        }
    )
    return counts.filter(linked.any(axis=1))
