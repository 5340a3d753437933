"""SimHash near-duplicate detection, using a grid range join on per-segment bit counts to find pairs.

A fingerprint is split into 32 two-bit segments, and each segment's popcount is one coordinate of a point.
Flipping a bit changes one coordinate by one, so the Manhattan distance between two points is a lower bound on the
fingerprints' Hamming distance. Points within distance r differ on at most r axes. The axes are therefore assigned
round-robin to r + 3 bands, and a grid of unit cells is built for every combination of three bands: points in range
share a cell in at least one grid. Pairs in a cell are filtered by Manhattan distance and then verified by exact
Hamming distance, so there are no false negatives or false positives.

Short segments keep the grids selective: with bytes as segments, about one pair in a thousand would be in range.
"""

from __future__ import annotations

from functools import partial
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    shiftleft,
    shiftrightunsigned,
    struct,
    xxhash64,
)
from xxhash import xxh64_intdigest

from martsmith.llm.batches import split_balanced_ranges
from martsmith.llm.components import (
    EDGE_SCHEMA,
    MAX_EDGES_IN_MEMORY,
    to_star_edges,
    connected_components,
)
from martsmith.llm.runtime import (
    Batches,
    CheckpointWorkspace,
    make_arrow_udf,
    map_batches,
)
from martsmith.llm.skew import skew_join
from martsmith.operators.frames import alias_columns
from martsmith.sources.scratch import materialize

HASH_SEED = 42
SEGMENTS = 32

_SEGMENT_LOW_BITS_MASK = 0x5555555555555555
_POINTS_PER_BATCH = 100_000
_SHINGLES_PER_BATCH = 60_000


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    bands_per_grid: int = 3,
    tile_points: int = 512,
) -> DataFrame:
    """Return one row per input row: ``doc_id``, its ``fingerprint`` as a long, and ``component_id``.

    Fingerprints within Hamming distance ``max_distance`` are connected, and a component's id is its smallest
    ``doc_id``. Null and blank texts have fingerprint zero and match like any other. Rows with a null id are dropped;
    duplicate rows produce duplicate results. Different texts with the same id each keep their own fingerprint.

    Fingerprints are deduplicated before the join. A cell with more than ``tile_points`` points is split into tiles
    for separate tasks, and each task emits a spanning forest rather than all pairs. Cells stay small up to about
    10^10 distinct fingerprints; a larger ``bands_per_grid`` gives more and finer grids.
    """
    fingerprint_udf = make_arrow_udf(
        docs.sparkSession, partial(_compute_fingerprints, shingle_words), "bigint"
    )
    fingerprints = docs.filter(col("doc_id").isNotNull()).select(
        *alias_columns(
            doc_id=col("doc_id").cast("bigint"),
            fingerprint=fingerprint_udf(col("text").cast("binary")),
        )
    )
    with CheckpointWorkspace() as workspace:
        fingerprints = workspace.store(fingerprints)
        points = workspace.store(
            fingerprints.groupBy("fingerprint").agg(
                *alias_columns(node=F.min("doc_id"), copies=count("*"))
            )
        )
        tiles = _build_tiles(
            points, grid_masks(max_distance, bands_per_grid), tile_points, workspace
        )
        edges = workspace.store(
            map_batches(tiles, partial(_find_links, max_distance), EDGE_SCHEMA)
        )
        roots = connected_components(edges, workspace)
        components = points.join(roots, "node", "left").withColumn(
            "component_id", coalesce("root", "node")
        )
        components = workspace.store(
            components.select("fingerprint", "copies", "component_id")
        )
        doc_components = skew_join(fingerprints, components, "fingerprint", "copies")
        return materialize(
            doc_components.select("doc_id", "fingerprint", "component_id")
        )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Keep the row with the smallest id in each near-duplicate group, unchanged. Rows with a null id are dropped.

    If several rows share that id, one whose text sorts last is kept.
    """
    groups = find_near_duplicate_groups(docs, shingle_words, max_distance)
    canonical_ids = groups.filter(col("doc_id") == col("component_id")).select("doc_id")
    # Blank the text inside the row struct to avoid shuffling it twice.
    rows = docs.select(
        "doc_id", "text", struct("*").withField("text", lit("")).alias("row")
    )
    row_number = F.row_number().over(Window.partitionBy("doc_id").orderBy(desc("text")))
    deduplicated = (
        rows.join(canonical_ids, "doc_id", "left_semi")
        .withColumn("place", row_number)
        .filter(col("place") == 1)
    )
    return deduplicated.select(
        col("row").withField("text", col("text")).alias("row")
    ).select("row.*")


def simhash(text: bytes, shingle_words: int) -> int:
    """Compute the SimHash: the bits set in over half the XXH64 hashes of the ASCII-lowercased text's shingles.

    A text with fewer than ``shingle_words`` words is treated as a single shingle.
    """
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(*(words[offset:] for offset in range(min(shingle_words, len(words))))),
    )
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(HASH_SEED)), "<u8")
    bit_counts = np.zeros(64, np.int64)
    for offset in range(0, len(hashes), _SHINGLES_PER_BATCH):
        bits = np.unpackbits(
            hashes[offset : offset + _SHINGLES_PER_BATCH].view(np.uint8)
        )
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int.from_bytes(np.packbits(2 * bit_counts > len(hashes)), "little")


def segment_counts(fingerprint: Column) -> Column:
    """Convert a fingerprint to a point by replacing each segment with its popcount in unary (00, 01, 11).

    In this encoding, the Manhattan distance between two points equals their Hamming distance.
    """
    low = fingerprint.bitwiseAND(_SEGMENT_LOW_BITS_MASK)
    high = shiftrightunsigned(fingerprint, 1).bitwiseAND(_SEGMENT_LOW_BITS_MASK)
    return shiftleft(low.bitwiseAND(high), 1).bitwiseOR(low.bitwiseOR(high))


def grid_masks(max_distance: int, bands_per_grid: int) -> list[int]:
    """Return one bitmask per grid, as a signed long, that selects the bits identifying a point's cell."""
    num_bands = max_distance + bands_per_grid
    if max_distance < 0 or bands_per_grid < 1 or num_bands > SEGMENTS:
        raise ValueError(
            f"{SEGMENTS} segments give no grids of {bands_per_grid} bands for distance {max_distance}"
        )
    band_masks = [
        sum(0b11 << 2 * axis for axis in range(band, SEGMENTS, num_bands))
        for band in range(num_bands)
    ]
    masks = [
        sum(combination) for combination in combinations(band_masks, bands_per_grid)
    ]
    return np.array(masks, np.uint64).view(np.int64).tolist()


def _compute_fingerprints(shingle_words: int, texts: pa.Array) -> pa.Array:
    fingerprints = np.fromiter(
        (simhash(text.as_py() or b"", shingle_words) for text in texts), np.uint64
    )
    return pa.array(fingerprints.view(np.int64))


def _build_tiles(
    points: DataFrame,
    masks: list[int],
    tile_points: int,
    workspace: CheckpointWorkspace,
) -> DataFrame:
    """Group points into bounded ``members`` lists, so that any two points in the same cell share at least one."""
    embedded = points.select(
        "node", "fingerprint", segment_counts(col("fingerprint")).alias("point")
    )
    cells = [
        xxhash64(lit(grid), col("point").bitwiseAND(mask))
        for grid, mask in enumerate(masks)
    ]
    cell_points = embedded.select(
        "node", "fingerprint", explode(array(*cells)).alias("cell")
    )
    cell_counts = workspace.store(
        cell_points.groupBy("cell").count().filter(col("count") > 1)
    )

    num_parts = ceil(col("count") / tile_points)
    part = pmod(xxhash64("fingerprint"), num_parts)
    other_part = col("other_part")
    replicated = skew_join(cell_points, cell_counts, "cell", "count").withColumn(
        "other_part", explode(sequence(lit(0), num_parts - 1))
    )
    member = struct(
        "node", "fingerprint", segment_counts(col("fingerprint")).alias("point")
    )
    tiles = replicated.groupBy(
        "cell", least(part, other_part), greatest(part, other_part)
    )
    return tiles.agg(collect_list(member).alias("members")).select("members")


def _find_links(max_distance: int, batches: Batches) -> Batches:
    for batch in batches:
        sizes = pc.list_value_length(batch["members"]).to_numpy()
        largest_first = np.argsort(-sizes)
        for start, end in split_balanced_ranges(
            sizes[largest_first], _POINTS_PER_BATCH
        ):
            indices = largest_first[start:end]
            forest = _build_spanning_forest(
                batch["members"].take(indices).flatten(), sizes[indices], max_distance
            )
            yield pa.record_batch(list(forest), ["node", "root"])


def _build_spanning_forest(
    members: pa.StructArray, sizes: np.ndarray, max_distance: int
) -> tuple[np.ndarray, np.ndarray]:
    """Build a spanning forest of the near-duplicate edges in concatenated tiles, ordered largest first.

    Each pass compares all pairs of points at a fixed offset. Comparisons that cross a tile boundary are harmless,
    since they can only add valid edges.
    """
    nodes = members.field("node").to_numpy()
    points, fingerprints = (
        members.field(name).to_numpy().view(np.uint64)
        for name in ("point", "fingerprint")
    )
    edges = [np.empty((2, 0), np.int64)]
    num_buffered = 0
    for offset in range(1, sizes[0]):
        end = sizes[sizes > offset].sum()
        candidates = np.flatnonzero(
            np.bitwise_count(points[: end - offset] ^ points[offset:end])
            <= max_distance
        )
        matches = candidates[
            np.bitwise_count(
                fingerprints[candidates] ^ fingerprints[candidates + offset]
            )
            <= max_distance
        ]
        edges.append(np.stack([nodes[matches], nodes[matches + offset]]))
        num_buffered += len(matches)
        if num_buffered > MAX_EDGES_IN_MEMORY:
            edges = [np.stack(to_star_edges(*np.hstack(edges)))]
            num_buffered = 0
    return to_star_edges(*np.hstack(edges))
