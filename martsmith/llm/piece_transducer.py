"""SentencePiece tokenization as a weighted finite-state transducer from characters to piece ids.

Three transducers are composed with the input on the fly:

* the normaliser rewrites the text deterministically;
* the lexicon is a trie whose final states emit a piece and return to the root, with a byte fallback arc for
  out-of-vocabulary characters;
* the grammar assigns each piece a weight conditioned on the previous piece.

Weights use the tropical semiring: they are summed along a path and the shortest path is selected. A unigram grammar
has one state, and a piece's weight is its negative log-probability. BPE scores are merge ranks, so their sum does not
determine the encoding. However, a piece sequence is a valid BPE encoding if and only if every adjacent pair is
unchanged when re-encoded in isolation (Berglund and van der Merwe, 2023). The BPE grammar therefore uses the previous
piece as its state and gives invalid pairs infinite weight. In both cases, the search needs only one grammar state
per input position.

Every path passes through the boundaries that no piece can span. Texts are split at those boundaries, and each batch's
segments are deduplicated and searched in one vectorised pass.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator, Sequence
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa

from martsmith.llm.piece_model import PieceKind, PieceModel

SPACE_SYMBOL = "▁"

_NUM_CODE_POINTS = 0x110000
_FALLBACK_PENALTY = 10.0
_PAIR_CACHE_SIZE = 4_194_301


class PieceTransducer:
    """A compiled SentencePiece model. Memory is bounded by the vocabulary and a fixed-size cache of grammar arcs."""

    def __init__(self, model: PieceModel):
        self._model = model
        self._texts = [
            piece.text if piece.kind == PieceKind.NORMAL else ""
            for piece in model.pieces
        ]
        self._scores = {
            text: piece.score for text, piece in zip(self._texts, model.pieces) if text
        }
        # The fallback arc emits the unknown piece, which is later expanded into byte pieces.
        self._unknown = model.unknown_id
        byte_ids = {
            piece.text: piece_id
            for piece_id, piece in enumerate(model.pieces)
            if piece.kind == PieceKind.BYTE
        }
        self._byte_ids = np.array(
            [byte_ids[name] for name in sorted(byte_ids)], np.int32
        )
        self._weights = np.array(
            [1.0 if model.is_bpe else -piece.score for piece in model.pieces]
        )
        self._weights[self._unknown] = (
            1.0 if model.is_bpe else _FALLBACK_PENALTY - min(self._scores.values())
        )

        # Each lexicon state is a piece prefix and shares its index with its only incoming arc. The root is state 0.
        prefixes = sorted(
            {text[:end] for text in self._texts for end in range(len(text) + 1)}
        )
        states = {prefix: state for state, prefix in enumerate(prefixes)}
        self._arcs = pd.Index(
            [
                -1,
                *(
                    states[prefix[:-1]] * _NUM_CODE_POINTS + ord(prefix[-1])
                    for prefix in prefixes[1:]
                ),
            ]
        )
        ids = {text: piece_id for piece_id, text in enumerate(self._texts) if text}
        self._outputs = np.array([ids.get(prefix, -1) for prefix in prefixes], np.int32)
        self._joined = pd.Index(
            {
                ord(a) * _NUM_CODE_POINTS + ord(b)
                for text in self._texts
                for a, b in pairwise(text)
            }
        )
        self._tags = np.full(_PAIR_CACHE_SIZE, -1, np.int32)
        self._allowed = np.zeros(_PAIR_CACHE_SIZE, bool)

    def encode(self, texts: Sequence[str]) -> pa.ListArray:
        """Encode each text as the piece ids on its shortest path."""
        normalised = [self.normalise(text) for text in texts]
        code_points = np.frombuffer("".join(normalised).encode("utf-32-le"), "<u4")
        text_starts = np.cumsum([0, *map(len, normalised)])
        is_boundary = np.ones(len(code_points) + 1, bool)
        is_boundary[1:-1] = (
            self._joined.get_indexer(
                code_points[:-1].astype(np.int64) * _NUM_CODE_POINTS + code_points[1:]
            )
            < 0
        )
        is_boundary[text_starts] = True
        boundaries = np.flatnonzero(is_boundary)

        segment_indices, segment_code_points, offsets = _deduplicate_segments(
            code_points, boundaries
        )
        paths = self._shortest_paths(segment_code_points, offsets).take(segment_indices)
        ids = pa.ListArray.from_arrays(
            paths.offsets.take(np.searchsorted(boundaries, text_starts)), paths.values
        )
        # Without byte fallback, consecutive unknown characters collapse into a single unknown piece.
        return (
            ids if len(self._byte_ids) else _collapse_repeated_piece(ids, self._unknown)
        )

    def normalise(self, text: str) -> str:
        if self._model.character_map:
            text = _apply_character_map(self._model.character_map, text)
        if self._model.remove_extra_spaces:
            text = re.sub(" +", " ", text).lstrip(" ").rstrip(f" {SPACE_SYMBOL}")
        if text and self._model.add_dummy_prefix:
            text = f" {text}"
        return text.replace(" ", SPACE_SYMBOL)

    def _compose(
        self, code_points: np.ndarray, offsets: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Compose the segments with the lexicon, yielding batches of arcs in order of end position within a segment.

        Each arc consists of the position before its piece (-1 at a segment start), its last position, and the piece id.
        """
        has_next = np.ones(len(code_points), bool)
        has_next[offsets[1:] - 1] = False
        frontier = positions = offsets[:-1]
        origins = np.full(len(frontier), -1)
        states = np.zeros(len(frontier), np.int64)
        while len(frontier):
            states = self._arcs.get_indexer(
                states * _NUM_CODE_POINTS + code_points[positions]
            ).clip(0)
            pieces = self._outputs[states]
            # Traversals that just left the root come first; use the fallback for those that matched no piece.
            pieces[np.flatnonzero(pieces[: len(frontier)] < 0)] = self._unknown
            matched = np.flatnonzero(pieces >= 0)
            yield origins[matched], positions[matched], pieces[matched]

            frontier = frontier[has_next[frontier]] + 1
            active = np.flatnonzero((states > 0) & has_next[positions])
            origins = np.concatenate([frontier - 1, origins[active]])
            positions = np.concatenate([frontier, positions[active] + 1])
            states = np.concatenate([np.zeros_like(frontier), states[active]])

    def _shortest_paths(
        self, code_points: np.ndarray, offsets: np.ndarray
    ) -> pa.ListArray:
        """Relax arcs in input order, then backtrack from each segment's end. The last slot holds the start state."""
        distance = np.append(np.full(len(code_points), np.inf), 0.0)
        last_piece = np.full(len(code_points) + 1, self._unknown, np.int32)
        backpointers = np.zeros(len(code_points), np.int32)
        for origins, ends, pieces in self._compose(code_points, offsets):
            if self._model.is_bpe:
                valid_arcs = np.flatnonzero(
                    self._may_follow(last_piece[origins], pieces)
                )
                origins = origins[valid_arcs]
                ends = ends[valid_arcs]
                pieces = pieces[valid_arcs]
            path_costs = distance[origins] + self._weights[pieces]
            np.minimum.at(distance, ends, path_costs)
            best_arcs = np.flatnonzero(path_costs == distance[ends])
            backpointers[ends[best_arcs]] = origins[best_arcs]
            selected_arcs = best_arcs[
                backpointers[ends[best_arcs]] == origins[best_arcs]
            ]
            last_piece[ends[selected_arcs]] = pieces[selected_arcs]

        on_path = np.zeros(len(code_points), bool)
        ends = offsets[1:] - 1
        while len(ends):
            on_path[ends] = True
            ends = backpointers[ends][backpointers[ends] >= 0]
        return self._emit(np.where(on_path, last_piece[:-1], -1), code_points, offsets)

    def _emit(
        self, pieces: np.ndarray, code_points: np.ndarray, offsets: np.ndarray
    ) -> pa.ListArray:
        """Build each segment's ids from the piece ending at each position, expanding fallback arcs into byte pieces."""
        counts = (pieces >= 0).astype(np.int32)
        is_fallback = (pieces == self._unknown) & bool(len(self._byte_ids))
        counts[is_fallback] += np.searchsorted(
            [0x80, 0x800, 0x10000], code_points[is_fallback], side="right"
        )
        ids = np.repeat(pieces, counts)
        fallback_bytes = code_points[is_fallback].tobytes().decode("utf-32-le").encode()
        ids[np.repeat(is_fallback, counts)] = self._byte_ids[
            np.frombuffer(fallback_bytes, np.uint8)
        ]
        return pa.ListArray.from_arrays(
            np.append(0, np.cumsum(counts))[offsets].astype(np.int32), ids
        )

    def _may_follow(self, previous: np.ndarray, pieces: np.ndarray) -> np.ndarray:
        """Return a mask of the piece pairs the grammar allows, computed lazily and stored in a fixed-size cache."""
        pairs = previous.astype(np.int64) * len(self._texts) + pieces
        tags, slots = np.divmod(pairs, _PAIR_CACHE_SIZE)
        allowed = self._allowed[slots]
        cache_misses = np.flatnonzero(self._tags[slots] != tags)
        if len(cache_misses):
            new_pairs, inverse = np.unique(pairs[cache_misses], return_inverse=True)
            is_valid = np.array(
                [
                    self._survive_merging(*divmod(pair, len(self._texts)))
                    for pair in new_pairs.tolist()
                ]
            )
            allowed[cache_misses] = is_valid[inverse]
            target_slots, first_idx = np.unique(
                new_pairs % _PAIR_CACHE_SIZE, return_index=True
            )
            self._tags[target_slots], self._allowed[target_slots] = (
                new_pairs[first_idx] // _PAIR_CACHE_SIZE,
                is_valid[first_idx],
            )
        return allowed

    def _survive_merging(self, *piece_ids: int) -> bool:
        """Check whether BPE merges (highest score first, leftmost on ties) reproduce these pieces from their characters."""
        texts = [
            self._texts[piece_id] for piece_id in piece_ids if self._texts[piece_id]
        ]
        symbols = list("".join(texts))
        while len(symbols) > 1:
            scores = [
                self._scores.get(left + right, -math.inf)
                for left, right in pairwise(symbols)
            ]
            if (best_score := max(scores)) == -math.inf:
                break
            merge_idx = scores.index(best_score)
            symbols[merge_idx : merge_idx + 2] = [
                symbols[merge_idx] + symbols[merge_idx + 1]
            ]
        return symbols == texts


def _deduplicate_segments(
    code_points: np.ndarray, boundaries: np.ndarray
) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Dictionary-encode the segments, returning their indices and the distinct segments' code points and offsets."""
    segments = pa.Array.from_buffers(
        pa.large_binary(),
        len(boundaries) - 1,
        [None, *map(pa.py_buffer, (4 * boundaries, code_points))],
    )
    encoded = segments.dictionary_encode()
    _, byte_offsets, content = encoded.dictionary.buffers()
    offsets = np.frombuffer(byte_offsets, np.int64, len(encoded.dictionary) + 1) // 4
    return encoded.indices, np.frombuffer(content, "<u4", offsets[-1]), offsets


def _collapse_repeated_piece(sequences: pa.ListArray, piece_id: int) -> pa.ListArray:
    ids = sequences.values.to_numpy()
    offsets = sequences.offsets.to_numpy()
    keep_mask = np.ones(len(ids) + 1, bool)
    keep_mask[1:-1] = (ids[1:] != piece_id) | (ids[:-1] != piece_id)
    keep_mask[offsets] = True
    return pa.ListArray.from_arrays(
        np.cumsum(keep_mask, dtype=np.int32)[offsets] - 1, ids[keep_mask[:-1]]
    )


def _apply_character_map(character_map: bytes, text: str) -> str:
    """Apply the model's normalisation rules, longest match first. They are stored as a byte-level double-array trie."""
    trie_end = 4 + int.from_bytes(character_map[:4], "little")
    units = memoryview(character_map)[4:trie_end].cast("I")
    source = text.encode()

    def get_child_base(node: int) -> int:
        return node ^ (units[node] >> 10 << ((units[node] & 0x200) >> 6))

    normalised, start = bytearray(), 0
    while start < len(source):
        node, end, replacement = 0, start + 1, source[start : start + 1]
        for position in range(start, len(source)):
            node = get_child_base(node) ^ source[position]
            if not source[position] or units[node] & 0x800000FF != source[position]:
                break
            if units[node] & 0x100:
                replacement_start = trie_end + (
                    units[get_child_base(node)] & 0x7FFFFFFF
                )
                end = position + 1
                replacement = character_map[
                    replacement_start : character_map.index(0, replacement_start)
                ]
        normalised += replacement
        start = end
    return normalised.decode()
