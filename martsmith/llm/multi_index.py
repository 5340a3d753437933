"""Approximate maximum inner product search with an inverted multi-index (Babenko and Lempitsky, 2012).

The two halves of a vector are quantised separately, and the resulting pair of centroids identifies its cell. The
distance from a query to a centroid is their negated inner product, which is additive over the halves. Cells are
popped from a heap in order of total distance until they contain enough candidates, which are then reranked using the
original vectors.

Only the codebooks and cell sizes are broadcast. Entries are partitioned into evenly sized shards, with large cells
split across several, and each query is sent once to every shard containing cells it probes. A shard is replicated
only once per task needed to serve its queries.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    desc,
    explode,
    floor,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    xxhash64,
)

from martsmith.llm.batches import positions_in_runs, find_run_starts
from martsmith.llm.runtime import (
    Batches,
    CheckpointWorkspace,
    make_arrow_udf,
    map_batches,
    map_cogroups,
)
from martsmith.llm.skew import skew_join, bounded_sample
from martsmith.llm.vectors import to_matrix, is_valid_vector, deduplicate_by_id
from martsmith.operators.frames import alias_columns, union_all
from martsmith.sources.scratch import materialize

ENTRIES_PER_CELL = 32

_PROBE_SCHEMA = (
    "query_id bigint, vector array<double>, shard bigint, cells array<bigint>"
)
_SCORED_SCHEMA = "query_id bigint, vec_id bigint, score double, cell bigint"
_BATCH_ROWS = 256
_KMEANS_ITERATIONS = 12


@dataclass(frozen=True)
class Quantiser:
    """Codebooks for the two vector halves. Cell id = first centroid index * len(second) + second centroid index."""

    first: np.ndarray
    second: np.ndarray

    @property
    def dimension(self) -> int:
        return self.first.shape[1] + self.second.shape[1]

    def cells(self, vectors: np.ndarray) -> np.ndarray:
        left, right = np.hsplit(vectors, [self.first.shape[1]])
        return _nearest_centroids(left, self.first) * len(
            self.second
        ) + _nearest_centroids(right, self.second)

    def distances(self, query: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        left, right = np.split(query, [self.first.shape[1]])
        return -(self.first @ left), -(self.second @ right)

    def traverse(self, query: np.ndarray) -> Iterator[int]:
        """Yield all cell ids, nearest first. The heap holds the next unvisited cell of each row reached so far."""
        first_dists, second_dists = self.distances(query)
        rows = np.argsort(first_dists).tolist()
        columns = np.argsort(second_dists).tolist()
        row_dists = first_dists[rows].tolist()
        column_dists = second_dists[columns].tolist()
        heap = [(row_dists[0] + column_dists[0], 0, 0)]
        while heap:
            _, row, column = heapq.heappop(heap)
            yield rows[row] * len(columns) + columns[column]
            if column + 1 < len(columns):
                heapq.heappush(
                    heap, (row_dists[row] + column_dists[column + 1], row, column + 1)
                )
            if column == 0 and row + 1 < len(rows):
                heapq.heappush(heap, (row_dists[row + 1] + column_dists[0], row + 1, 0))


class MultiIndex(NamedTuple):
    """The quantiser, the number of entries in each cell, and the stored entries (``vec_id``, ``vector``, ``cell``)."""

    quantiser: Quantiser
    cell_sizes: np.ndarray
    entries: DataFrame


class SearchResult(NamedTuple):
    """Search results, the candidate count per query, and the recall measured on held-out queries."""

    rows: DataFrame
    candidates: int
    recall: float


def build_index(
    vectors: DataFrame,
    sample_rows: int = 20_000,
    max_centroids: int = 1024,
    seed: int = 0,
) -> list[MultiIndex]:
    """Build one index per vector dimension, fitting its codebooks with k-means on at most ``sample_rows`` rows.

    Rows are dropped if the id or vector is null, or if the vector is all zeros or contains a null or non-finite value.
    Rows are deduplicated by id, keeping the vector that sorts first. If no rows are valid, return one empty index.
    """
    vector_size = size("vector")
    with CheckpointWorkspace() as workspace:
        valid_vectors = workspace.store(
            deduplicate_by_id(_select_valid_vectors(vectors))
        )
        dimension_counts = sorted(
            valid_vectors.groupBy(vector_size).count().collect()
        ) or [(0, 0)]
        return [
            _build_index_for_dimension(
                valid_vectors.where(vector_size == dimension),
                dimension,
                row_count,
                sample_rows,
                max_centroids,
                seed,
            )
            for dimension, row_count in dimension_counts
        ]


def _build_index_for_dimension(
    vectors: DataFrame,
    dimension: int,
    row_count: int,
    sample_rows: int,
    max_centroids: int,
    seed: int,
) -> MultiIndex:
    sample = to_matrix(
        bounded_sample(vectors, "vec_id", sample_rows, row_count, seed).toArrow()[
            "vector"
        ]
    )
    num_centroids = min(
        math.ceil(math.sqrt(row_count / ENTRIES_PER_CELL)), max_centroids
    )
    quantiser = Quantiser(
        *(
            _fit_kmeans(half, num_centroids)
            for half in np.hsplit(sample, [dimension // 2])
        )
    )

    quantiser_bc = vectors.sparkSession.sparkContext.broadcast(quantiser)
    cell_udf = make_arrow_udf(
        vectors.sparkSession,
        lambda batch: pa.array(quantiser_bc.value.cells(to_matrix(batch))),
        "bigint",
    )
    entries = materialize(vectors.withColumn("cell", cell_udf("vector")))
    counts = entries.groupBy("cell").count().toArrow()
    cell_sizes = np.zeros(len(quantiser.first) ** 2, np.int64)
    cell_sizes[counts["cell"].to_numpy()] = counts["count"].to_numpy()
    return MultiIndex(quantiser, cell_sizes, entries)


def find_nearest_neighbours(
    indexes: list[MultiIndex],
    queries: DataFrame,
    k: int,
    target_recall: float = 0.97,
    sample_queries: int = 256,
) -> SearchResult:
    """Run ``search`` with the candidate count tuned to reach ``target_recall``.

    Ground truth comes from a brute-force search on up to ``sample_queries`` queries. Half of this sample tunes the
    candidate count. Recall is measured on the held-out half, and is 1 if that half is empty. Clustered vectors only
    require scanning a small fraction of the index; unstructured vectors require scanning much of it.
    Each vector dimension is sampled and tuned separately. The maximum candidate count and minimum recall are reported.
    """
    results, candidate_counts, recalls = zip(
        *(
            _search_with_target_recall(index, queries, k, target_recall, sample_queries)
            for index in indexes
        )
    )
    return SearchResult(union_all(results), max(candidate_counts), min(recalls))


def _search_with_target_recall(
    index: MultiIndex,
    queries: DataFrame,
    k: int,
    target_recall: float,
    sample_queries: int,
) -> SearchResult:
    valid_queries = _select_queries_for_index(index, queries)
    sample = bounded_sample(
        valid_queries, "query_id", sample_queries, valid_queries.count()
    ).toArrow()
    query_ids = sample["query_id"].to_numpy()
    query_matrix = to_matrix(sample["vector"])
    ground_truth = find_exact_neighbours(index, query_ids, query_matrix, k).toPandas()

    candidate_counts = [k + 1]
    for query_id, query in zip(query_ids[::2], query_matrix[::2]):
        distances = np.add.outer(*index.quantiser.distances(query)).ravel()
        cells = ground_truth.cell[ground_truth.query_id == query_id]
        candidate_counts += [
            index.cell_sizes[distances < distances[cell]].sum() + 1 for cell in cells
        ]
    candidates = int(np.quantile(candidate_counts, target_recall, method="higher"))
    results = search([index], queries, k, candidates)

    held_out = ground_truth[ground_truth.query_id.isin(query_ids[1::2])]
    expected = set(zip(held_out.query_id, held_out.vec_id))
    retrieved = (
        results.where(col("query_id").isin(query_ids[1::2].tolist()))
        .select("query_id", "vec_id")
        .collect()
    )
    return SearchResult(
        results,
        candidates,
        len(expected & set(retrieved)) / len(expected) if expected else 1.0,
    )


def search(
    indexes: list[MultiIndex],
    queries: DataFrame,
    k: int,
    candidates: int,
    max_shard_entries: int = 8192,
    queries_per_task: int = 2048,
) -> DataFrame:
    """Return the top ``k`` neighbours among the first ``candidates`` entries probed for each query.

    The output columns are ``query_id``, ``rank``, ``vec_id`` and ``score``. Cells are scanned in full, and enough are
    probed to return ``k`` results if the index is large enough. The score is the double-precision inner product, with
    ties broken by the smaller id. Entries with the query's own id are excluded. Invalid queries are dropped and the
    rest are deduplicated by id. Queries are only compared with vectors of the same dimension.
    """
    return union_all(
        [
            _search_single_index(
                index, queries, k, candidates, max_shard_entries, queries_per_task
            )
            for index in indexes
        ]
    )


def _search_single_index(
    index: MultiIndex,
    queries: DataFrame,
    k: int,
    candidates: int,
    max_shard_entries: int,
    queries_per_task: int,
) -> DataFrame:
    spark = queries.sparkSession
    cell_offsets = np.cumsum(index.cell_sizes) - index.cell_sizes
    total_entries = max(int(index.cell_sizes.sum()), 1)
    shard_entries = math.ceil(
        total_entries / math.ceil(total_entries / max_shard_entries)
    )
    layout = spark.sparkContext.broadcast(
        (index.quantiser, index.cell_sizes, cell_offsets)
    )
    cells = pa.table(
        {
            "cell": np.arange(len(cell_offsets)),
            "before": cell_offsets,
            "size": index.cell_sizes,
        }
    )
    shard = floor(
        (col("before") + pmod(xxhash64("vec_id"), col("size"))) / shard_entries
    )
    entries = index.entries.join(broadcast(spark.createDataFrame(cells)), "cell")
    entries = entries.select("vec_id", "vector", "cell", shard.alias("shard"))

    # Queries are small but expensive to process, so repartition for more parallelism than their size alone would give.
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    partitioned_queries = _select_queries_for_index(index, queries).repartition(
        num_partitions, xxhash64("query_id")
    )
    probe_fn = partial(_generate_probes, layout, max(candidates, k + 1), shard_entries)
    with CheckpointWorkspace() as workspace:
        probes = workspace.store(
            map_batches(partitioned_queries, probe_fn, _PROBE_SCHEMA)
        )
        probe_counts = workspace.store(probes.groupBy("shard").count())
        num_blocks = ceil(col("count") / queries_per_task)
        salted_probes = skew_join(probes, probe_counts, "shard", "count").withColumn(
            "block", pmod(xxhash64("query_id"), num_blocks)
        )
        replicated_entries = entries.join(probe_counts, "shard").withColumn(
            "block", explode(sequence(lit(0), num_blocks - 1))
        )
        scored = map_cogroups(
            salted_probes,
            replicated_entries,
            ["shard", "block"],
            partial(_rerank, k),
            _SCORED_SCHEMA,
        )
        return materialize(_select_top_k(scored, k).drop("cell"))


def find_exact_neighbours(
    index: MultiIndex, query_ids: np.ndarray, queries: np.ndarray, k: int
) -> DataFrame:
    """Find exact neighbours and their ``cell`` by broadcasting a small set of queries and scanning every entry."""
    queries_bc = index.entries.sparkSession.sparkContext.broadcast((query_ids, queries))

    def score_batches(batches: Batches) -> Batches:
        ids, query_matrix = queries_bc.value
        for batch in batches:
            if len(ids):
                entries = _IndexShard(batch, k)
                yield entries.best(ids, query_matrix, query_matrix @ entries.vectors.T)

    return _select_top_k(map_batches(index.entries, score_batches, _SCORED_SCHEMA), k)


class _IndexShard:
    """A size-bounded index shard, sorted by cell.

    For duplicate vectors, only the ``k + 1`` smallest ids are kept, since the rest can never win a tie-break.
    """

    def __init__(self, rows: pa.RecordBatch | pa.Table, k: int):
        ids = rows["vec_id"].to_numpy()
        cells = rows["cell"].to_numpy()
        vectors = to_matrix(rows["vector"])
        _, duplicate_groups = np.unique(
            vectors.view(f"V{vectors.strides[0]}").ravel(), return_inverse=True
        )
        order = np.lexsort((ids, duplicate_groups, cells))
        order = order[positions_in_runs(duplicate_groups[order]) <= k]
        self.ids = ids[order]
        self.cells = cells[order]
        self.vectors = vectors[order]
        self._k = k

    def best(
        self, query_ids: np.ndarray, queries: np.ndarray, inner_products: np.ndarray
    ) -> pa.RecordBatch:
        """Return the top-k entries per query. ``inner_products`` must be ``-inf`` for entries a query does not probe.

        Rounding in matrix multiplication depends on the matrix shapes, so ``inner_products`` is only used to shortlist
        candidates. Their scores are recomputed in a fixed summation order so that ties are exact.
        """
        inner_products[query_ids[:, None] == self.ids] = -np.inf
        effective_k = min(self._k, len(self.ids))
        tolerance = 1e-12 * np.abs(queries).sum(axis=1) * np.abs(self.vectors).max()
        thresholds = (
            np.partition(inner_products, -effective_k)[:, -effective_k] - tolerance
        )
        query_idx, entry_idx = np.nonzero(
            (inner_products >= thresholds[:, None]) & (inner_products > -np.inf)
        )
        scores = np.zeros(len(query_idx))
        for dim in range(queries.shape[1]):
            scores += queries[query_idx, dim] * self.vectors[entry_idx, dim]
        order = np.lexsort((self.ids[entry_idx], -scores, query_idx))
        order = order[positions_in_runs(query_idx[order]) < self._k]
        columns = [
            query_ids[query_idx[order]],
            self.ids[entry_idx[order]],
            scores[order],
            self.cells[entry_idx[order]],
        ]
        return pa.record_batch(columns, ["query_id", "vec_id", "score", "cell"])


def _select_valid_vectors(vectors: DataFrame) -> DataFrame:
    return vectors.where(is_valid_vector()).select(
        *alias_columns(vec_id=col("vec_id").cast("bigint"), vector="embedding")
    )


def _select_queries_for_index(index: MultiIndex, queries: DataFrame) -> DataFrame:
    valid_queries = deduplicate_by_id(_select_valid_vectors(queries)).where(
        size("vector") == index.quantiser.dimension
    )
    return valid_queries.select(
        *alias_columns(query_id="vec_id", vector=col("vector").cast("array<double>"))
    )


def _select_top_k(scored: DataFrame, k: int) -> DataFrame:
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return scored.select(
        "query_id", rank.alias("rank"), "vec_id", "score", "cell"
    ).where(col("rank") <= k)


def _generate_probes(
    layout: Broadcast, candidates: int, shard_entries: int, batches: Batches
) -> Batches:
    """Emit one row per query and shard, listing the ``cells`` to probe in that shard."""
    quantiser, cell_sizes, cell_offsets = layout.value
    sizes = cell_sizes.tolist()
    for batch in batches:
        for row_idx, query in enumerate(to_matrix(batch["vector"])):
            probed_cells, remaining = [], candidates
            for cell in quantiser.traverse(query):
                if sizes[cell]:
                    probed_cells.append(cell)
                    if (remaining := remaining - sizes[cell]) <= 0:
                        break
            cells = np.sort(probed_cells)
            first_shard = cell_offsets[cells] // shard_entries
            last_shard = (cell_offsets[cells] + cell_sizes[cells] - 1) // shard_entries
            cells = np.repeat(cells, last_shard - first_shard + 1)
            shards = cell_offsets[cells] // shard_entries + positions_in_runs(cells)
            shard_starts = find_run_starts(shards)
            cells_by_shard = pa.ListArray.from_arrays(
                np.append(shard_starts, len(cells)).astype(np.int32), cells
            )
            query_rows = batch.take(np.full(len(shard_starts), row_idx))
            yield query_rows.append_column(
                "shard", pa.array(shards[shard_starts])
            ).append_column("cells", cells_by_shard)


def _rerank(k: int, probes: pa.Table, shard: pa.Table) -> pa.Table:
    if not len(probes) or not len(shard):
        return pa.table({})
    entries, results = _IndexShard(shard, k), []
    for batch in probes.to_batches(_BATCH_ROWS):
        queries = to_matrix(batch["vector"])
        cells = pc.list_flatten(batch["cells"]).to_numpy()
        query_indices = np.repeat(
            np.arange(len(batch)), pc.list_value_length(batch["cells"]).to_numpy()
        )
        order = np.argsort(cells, kind="stable")
        cell_starts = find_run_starts(cells[order])
        inner_products = np.full((len(batch), len(entries.ids)), -np.inf)
        for cell, rows in zip(
            cells[order][cell_starts], np.split(query_indices[order], cell_starts[1:])
        ):
            start, end = np.searchsorted(entries.cells, [cell, cell + 1])
            inner_products[rows, start:end] = (
                queries[rows] @ entries.vectors[start:end].T
            )
        results.append(
            entries.best(batch["query_id"].to_numpy(), queries, inner_products)
        )
    return pa.Table.from_batches(results)


def _fit_kmeans(sample: np.ndarray, num_centroids: int) -> np.ndarray:
    """Fit centroids with Lloyd's algorithm, initialised from the first rows. ``sample`` must be in random order."""
    centroids = sample[:num_centroids].copy()
    for _ in range(_KMEANS_ITERATIONS if len(sample) else 0):
        assignments = _nearest_centroids(sample, centroids)
        for cluster_id in np.unique(assignments):
            centroids[cluster_id] = sample[assignments == cluster_id].mean(axis=0)
    return centroids


def _nearest_centroids(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return (vectors @ centroids.T - (centroids**2).sum(axis=1) / 2).argmax(axis=1)
