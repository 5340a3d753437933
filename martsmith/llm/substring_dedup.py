"""Exact substring deduplication: remove long word sequences that already occur earlier in the corpus.

The reference text is split into shards of bounded size, each indexed by a suffix automaton. Documents are streamed
through the automata to compute matching statistics, and maximal matches that reach the minimum length are removed.

Matching every document against every shard would be quadratic, so windows are first routed by anchor. A window's
anchor is the minimum hash of its word n-grams, so identical windows have the same anchor. An anchor's owner is the
first document that contains it. The owners' passages form the reference text, and each passage is matched only
against its owner's shard. Windows with a unique anchor cannot be duplicates and are skipped. A window that is not
found in its owner may still occur in an intermediate document; these few windows are retried with the whole window
as the anchor. Anchors are used only for routing: a word is removed only if an automaton has matched it.

To handle skew, the automata of the hottest shards are broadcast, up to a fixed size limit, so that large groups of
duplicates are matched without a shuffle. All other automata are built in the tasks that receive their shard's
shuffled passages.
"""

from __future__ import annotations

import math
import pickle
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property, partial
from itertools import accumulate, count, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count_distinct,
    desc,
    lit,
    pmod,
    sha2,
    struct,
    when,
    xxhash64,
)

from martsmith.llm.anchors import compute_anchor_runs, find_word_boundaries
from martsmith.llm.batches import find_run_starts, split_batches_by_size
from martsmith.llm.runtime import (
    Batches,
    CheckpointWorkspace,
    make_arrow_udf,
    map_batches,
    map_cogroups,
)
from martsmith.llm.skew import skew_join
from martsmith.llm.spans import merge_spans
from martsmith.llm.suffix_automaton import Passage, SuffixAutomaton
from martsmith.operators.frames import alias_columns, union_all
from martsmith.sources.scratch import materialize

# Copies of a passage are spread across salt buckets ("lanes"), each processed by one task. Every lane rebuilds the
# automaton, so it is given this many shards' worth of words to match to amortize that cost.
SHARDS_PER_LANE = 10

_ANCHOR_SCHEMA = (
    "doc_id bigint, start int, anchor bigint, first int, windows int, places int"
)
_ROUTED_SCHEMA = (
    "doc_id bigint, start int, text binary, words int, owner bigint, copies bigint"
)
_MATCH_RESULT_SCHEMA = "doc_id bigint, start int, end int, text binary"
_ARROW_TYPES = {"bigint": pa.int64(), "int": pa.int32(), "binary": pa.binary()}


def find_duplicate_spans(
    docs_df: DataFrame,
    min_words: int = 20,
    shard_words: int = 20_000,
    broadcast_words: int = 200_000,
) -> DataFrame:
    """Return ``doc_id`` and ``removed_spans`` (``start``/``end`` word offsets) for documents with duplicate text.

    The spans cover every window of ``min_words`` words that also starts at an earlier position, either in the same
    document or in one with a smaller ID. All windows are evaluated against the original input. Words are split on
    ASCII whitespace and compared exactly. A shard holds about ``shard_words`` words, but an owner's passages are
    never split across shards. ``broadcast_words`` caps the total words in the broadcast automata. Neither setting
    affects the result. IDs with multiple distinct texts are excluded, because those texts have no defined order.
    """
    if min_words < 1:
        raise ValueError("min_words must be at least 1")
    pending_df = docs_df.filter(
        col("doc_id").isNotNull() & col("text").isNotNull()
    ).select(
        *alias_columns(
            doc_id=col("doc_id").cast("bigint"),
            start=lit(0),
            text=col("text").cast("binary"),
        )
    )
    with CheckpointWorkspace() as workspace:
        pending_df, matched_dfs = (
            pending_df.join(
                _find_conflicting_ids(docs_df, workspace), "doc_id", "left_anti"
            ),
            [],
        )
        for attempt in count():
            anchor_words = min_words if attempt else math.ceil(0.4 * min_words)
            routed_df = _route_passages(
                pending_df, min_words, anchor_words, attempt, workspace
            )
            results_df = _match_passages(
                routed_df, min_words, shard_words, broadcast_words, workspace
            )
            matched_dfs.append(results_df.filter(col("text").isNull()))
            pending_df = results_df.filter(col("text").isNotNull()).drop("end")
            if pending_df.isEmpty():
                break
        spans_df = (
            union_all(matched_dfs)
            .groupBy("doc_id")
            .agg(collect_set(struct("start", "end")).alias("spans"))
        )
        return materialize(
            spans_df.select("doc_id", merge_spans(col("spans")).alias("removed_spans"))
        )


def remove_duplicate_spans(
    docs_df: DataFrame, min_words: int = 20, **shard_options: int
) -> DataFrame:
    """Remove duplicate spans from ``text`` and add ``removed_spans`` and ``n_removed`` (the removed word count).

    Spans come from ``find_duplicate_spans``. Words are removed with their trailing whitespace; all other characters
    are preserved. Null texts, texts shorter than a window, rows with a null ID and IDs with conflicting texts are
    left unchanged. Duplicate rows count as one document and have the same spans removed.
    """
    spans = coalesce(when(col("text").isNotNull(), col("removed_spans")), array())
    joined_df = docs_df.drop("removed_spans").join(
        find_duplicate_spans(docs_df, min_words, **shard_options), "doc_id", "left"
    )
    deduplicated_text = make_arrow_udf(docs_df.sparkSession, _remove_spans, "string")(
        "text", spans
    )
    removed_count = aggregate(
        spans,
        lit(0).cast("bigint"),
        lambda total, span: total + span["end"] - span["start"],
    )
    return joined_df.withColumns(
        {"text": deduplicated_text, "removed_spans": spans, "n_removed": removed_count}
    )


def _find_conflicting_ids(
    docs_df: DataFrame, workspace: CheckpointWorkspace
) -> DataFrame:
    """Return the IDs that have more than one distinct text. Only rows with a duplicate ID are hashed."""
    duplicate_ids_df = workspace.store(
        docs_df.groupBy("doc_id").count().filter(col("count") > 1)
    )
    digests_df = docs_df.join(duplicate_ids_df, "doc_id", "left_semi").select(
        "doc_id", sha2("text", 256).alias("digest")
    )
    text_counts_df = digests_df.groupBy("doc_id").agg(
        count_distinct("digest").alias("texts")
    )
    return workspace.store(text_counts_df.filter(col("texts") > 1).select("doc_id"))


def _route_passages(
    passages: DataFrame,
    window: int,
    anchor_words: int,
    seed: int,
    workspace: CheckpointWorkspace,
) -> DataFrame:
    """Return the passage segments whose windows have a duplicate anchor, split wherever ``owner`` changes."""
    with CheckpointWorkspace() as temp_workspace:
        anchors_df = temp_workspace.store(
            map_batches(
                passages,
                partial(_extract_anchors, window, anchor_words, seed),
                _ANCHOR_SCHEMA,
            )
        )
        owners_df = anchors_df.groupBy("anchor").agg(
            *alias_columns(owner=F.min("doc_id"), copies=F.sum("places"))
        )
        duplicate_anchors_df = skew_join(
            anchors_df,
            temp_workspace.store(owners_df.filter(col("copies") > 1)),
            "anchor",
            "copies",
        )
        runs = collect_list(struct("first", "windows", "owner", "copies"))
        runs_df = workspace.store(
            duplicate_anchors_df.groupBy("doc_id", "start").agg(runs.alias("runs"))
        )
    return workspace.store(
        map_batches(
            passages.join(runs_df, ["doc_id", "start"]),
            partial(_split_passages_by_owner, window),
            _ROUTED_SCHEMA,
        )
    )


def _match_passages(
    routed_df: DataFrame,
    window: int,
    shard_words: int,
    broadcast_words: int,
    workspace: CheckpointWorkspace,
) -> DataFrame:
    """Match routed passages against their shards. ``text`` is null for matched spans and set for passages to retry."""
    is_reference = col("doc_id") == col("owner")
    # Count one extra word per passage for the separator.
    reference_words = F.sum(when(is_reference, col("words") + 1).otherwise(0))
    shard_count = 1 + (routed_df.agg(reference_words).first()[0] or 0) // shard_words
    lane_count = ceil(col("copies") * col("words") / (SHARDS_PER_LANE * shard_words))
    lane = when(is_reference, 0).otherwise(pmod(xxhash64("doc_id"), lane_count))
    sharded_df = routed_df.withColumns(
        {"shard": pmod(xxhash64("owner"), lit(shard_count)), "lane": lane}
    )

    shard_stats_df = sharded_df.groupBy("shard").agg(
        *alias_columns(size=reference_words, traffic=F.sum("words"))
    )
    shard_stats_df = shard_stats_df.filter(col("size") <= broadcast_words).orderBy(
        desc("traffic"), "shard"
    )
    hot_shards = shard_stats_df.limit(1 + 2 * broadcast_words // shard_words).collect()
    cumulative_sizes = accumulate(row["size"] for row in hot_shards)
    is_broadcast = col("shard").isin(
        [
            row.shard
            for row, total in zip(hot_shards, cumulative_sizes)
            if total <= broadcast_words
        ]
    )

    def build_pickled_automaton(reference: pa.Table) -> pa.Table:
        return pa.table(
            {
                "shard": reference["shard"][:1],
                "data": [pickle.dumps(_build_automaton(reference, window))],
            }
        )

    automata_df = (
        sharded_df.filter(is_broadcast & is_reference)
        .groupBy("shard")
        .applyInArrow(build_pickled_automaton, "shard long, data binary")
    )
    automata = routed_df.sparkSession.sparkContext.broadcast(
        {shard: _SerialisedAutomaton(data) for shard, data in automata_df.collect()}
    )
    broadcast_results_df = map_batches(
        sharded_df.filter(is_broadcast),
        partial(_match_broadcast_shards, window, automata),
        _MATCH_RESULT_SCHEMA,
    )

    non_broadcast_df = sharded_df.filter(~is_broadcast)
    lanes_df = non_broadcast_df.select("shard", "lane").distinct()
    cogroup_inputs = non_broadcast_df.filter(is_reference).drop("lane").join(
        lanes_df, "shard"
    ), non_broadcast_df.filter(~is_reference)
    shuffle_results_df = map_cogroups(
        *cogroup_inputs,
        ["shard", "lane"],
        partial(_match_cogroup, window),
        _MATCH_RESULT_SCHEMA,
    )
    try:
        return workspace.store(broadcast_results_df.unionByName(shuffle_results_df))
    finally:
        automata.destroy()


def _extract_anchors(
    window: int, anchor_words: int, seed: int, batches: Batches
) -> Batches:
    for batch in split_batches_by_size(batches, "text"):
        if runs := compute_anchor_runs(
            batch["text"].to_pylist(), window, anchor_words, seed
        ):
            passage_keys = batch.select(["doc_id", "start"]).take(runs.text)
            yield pa.record_batch(
                [*passage_keys.columns, *runs[1:]],
                [*passage_keys.column_names, *runs._fields[1:]],
            )


def _split_passages_by_owner(window: int, batches: Batches) -> Batches:
    """Emit one passage per run of consecutive windows with the same owner. ``copies`` is the minimum over its anchors."""
    for batch in split_batches_by_size(batches, "text"):
        row_indices = np.repeat(
            np.arange(len(batch)), batch["runs"].value_lengths().to_numpy()
        )
        runs = np.stack(
            [
                row_indices,
                *(field.to_numpy() for field in batch["runs"].flatten().flatten()),
            ]
        )
        # Sort runs by position and deduplicate them, since duplicate input rows produce the same runs.
        row_indices, run_offsets, window_counts, owners, copies = runs[
            :, np.unique(runs[0] << 32 | runs[1], return_index=True)[1]
        ]
        starts = find_run_starts(
            row_indices,
            owners,
            run_offsets - (np.cumsum(window_counts) - window_counts),
        )
        sizes = np.add.reduceat(window_counts, starts) + window - 1
        segment_copies = np.minimum.reduceat(copies, starts)
        segments = np.column_stack(
            [
                row_indices[starts],
                run_offsets[starts],
                sizes,
                owners[starts],
                segment_copies,
            ]
        ).tolist()

        source_rows = list(
            zip(*(batch[name].to_pylist() for name in ("doc_id", "start", "text")))
        )
        passages = []
        for index, row_segments in groupby(segments, key=itemgetter(0)):
            doc_id, start, text = source_rows[index]
            word_starts, word_ends = find_word_boundaries(text)
            for _, offset, size, *routing_fields in row_segments:
                if (last_word := offset + size - 1) < len(word_ends):
                    passages.append(
                        (
                            doc_id,
                            start + offset,
                            text[word_starts[offset] : word_ends[last_word]],
                            size,
                            *routing_fields,
                        )
                    )
        yield _to_record_batch(passages, _ROUTED_SCHEMA)


@dataclass
class _SerialisedAutomaton:
    """A pickled automaton that each worker unpickles once, on first use."""

    data: bytes

    @cached_property
    def automaton(self) -> SuffixAutomaton:
        return pickle.loads(self.data)


def _build_automaton(reference: pa.Table, window: int) -> SuffixAutomaton:
    return SuffixAutomaton(
        _iter_passages(
            reference.sort_by([("doc_id", "ascending"), ("start", "ascending")])
        ),
        window,
    )


def _match_broadcast_shards(
    window: int, automata: Broadcast, batches: Batches
) -> Batches:
    for batch in split_batches_by_size(batches, "text"):
        yield _match_batch(batch, lambda shard: automata.value[shard].automaton, window)


def _match_cogroup(window: int, reference: pa.Table, passages: pa.Table) -> pa.Table:
    automaton = _build_automaton(reference, window)
    # Reference passages are replicated to every lane, so only lane 0 emits their matches.
    reference_to_match = reference.filter(pc.field("lane") == 0)
    return pa.Table.from_batches(
        [
            _match_batch(rows, lambda _: automaton, window)
            for rows in (reference_to_match, passages)
        ]
    )


def _match_batch(
    passages: pa.RecordBatch | pa.Table,
    get_automaton: Callable[[int], SuffixAutomaton],
    window: int,
) -> pa.RecordBatch:
    results = []
    routes = zip(passages["shard"].to_pylist(), passages["owner"].to_pylist())
    for (doc_id, start, words), (shard, owner) in zip(_iter_passages(passages), routes):
        matches = get_automaton(shard).maximal_matches(doc_id, start, words)
        results += [
            (doc_id, start + begin, start + end, None) for begin, end in matches
        ]
        if doc_id != owner:
            gap_starts = [0, *(end - window + 1 for _, end in matches)]
            gap_ends = [*(begin + window - 1 for begin, _ in matches), len(words)]
            unmatched = (
                (begin, end)
                for begin, end in zip(gap_starts, gap_ends)
                if end - begin >= window
            )
            results += [
                (doc_id, start + begin, start + end, b" ".join(words[begin:end]))
                for begin, end in unmatched
            ]
    return _to_record_batch(results, _MATCH_RESULT_SCHEMA)


def _remove_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    def remove_from_text(
        text: bytes | None, text_spans: list[dict[str, int]]
    ) -> bytes | None:
        if not text or not text_spans:
            return text
        offsets = np.append(find_word_boundaries(text)[0], len(text))
        boundaries = [
            0,
            *offsets.take(
                [span[field] for span in text_spans for field in ("start", "end")],
                mode="clip",
            ),
            len(text),
        ]
        return b"".join(
            text[start:end] for start, end in zip(boundaries[::2], boundaries[1::2])
        )

    raw_texts = (text.as_py() for text in texts.cast(pa.binary()))
    return pa.array(
        map(remove_from_text, raw_texts, spans.to_pylist()), pa.binary()
    ).view(pa.string())


def _iter_passages(rows: pa.RecordBatch | pa.Table) -> Iterator[Passage]:
    return zip(
        rows["doc_id"].to_pylist(),
        rows["start"].to_pylist(),
        (text.as_py().split() for text in rows["text"]),
    )


def _to_record_batch(rows: list[tuple], schema: str) -> pa.RecordBatch:
    arrow_schema = pa.schema(
        (name, _ARROW_TYPES[type_name])
        for name, type_name in map(str.split, schema.split(","))
    )
    return pa.RecordBatch.from_struct_array(pa.array(rows, pa.struct(arrow_schema)))
