"""Anchor selection for sliding word windows using winnowing (Schleimer, Wilkerson and Aiken, 2003).

A window's anchor is the minimum hash of its word n-grams. Identical windows have identical anchors, and
adjacent windows usually share an anchor, so a text has far fewer anchors than words.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
from xxhash import xxh3_64_intdigest

from martsmith.llm.batches import positions_in_runs, find_run_starts

_LOW_32_BITS_MASK = np.uint64(0xFFFFFFFF)
_LEADING_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


class AnchorRuns(NamedTuple):
    """Parallel arrays with one entry per run of consecutive windows that share an anchor.

    Attributes:
        text: Index of the text containing the run.
        anchor: Anchor hash.
        first: Position of the run's first window in the text.
        windows: Number of windows in the run.
        places: Number of positions at which the anchor n-gram is selected in the run.
    """

    text: np.ndarray
    anchor: np.ndarray
    first: np.ndarray
    windows: np.ndarray
    places: np.ndarray


def find_word_boundaries(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end byte offsets of words delimited by ASCII whitespace."""
    codes = np.frombuffer(text, np.uint8)
    in_word = np.zeros(len(text) + 2, bool)
    in_word[1:-1] = (codes != ord(" ")) & ((codes < ord("\t")) | (codes > ord("\r")))
    boundaries = np.flatnonzero(in_word[1:] != in_word[:-1])
    return boundaries[::2], boundaries[1::2]


def compute_anchor_runs(
    texts: Sequence[bytes], window_size: int, ngram_size: int, seed: int
) -> AnchorRuns | None:
    """Compute the anchor runs over all windows of the texts. Return ``None`` if every text is shorter than a window."""
    joined = b" ".join(texts)
    multiplier = np.uint64(xxh3_64_intdigest(b"anchor", seed) | 1)
    starts, ends = find_word_boundaries(joined)
    word_offsets = np.searchsorted(
        starts, np.cumsum([0, *(len(text) + 1 for text in texts)])
    )
    text_idx = np.repeat(
        np.arange(len(texts)), (np.diff(word_offsets) - window_size + 1).clip(0)
    )
    if not len(text_idx):
        return None
    window_pos = positions_in_runs(text_idx)

    word_hashes = _hash_words(joined, starts, ends - starts, multiplier)
    ngram_hashes = np.zeros(len(word_hashes) - ngram_size + 1, np.uint64)
    for offset in range(ngram_size):
        ngram_hashes += word_hashes[offset : offset + len(ngram_hashes)]
        ngram_hashes *= multiplier
    anchor_pos = _sliding_argmin(ngram_hashes, window_size - ngram_size + 1)[
        word_offsets[text_idx] + window_pos
    ]

    run_starts = find_run_starts(text_idx, ngram_hashes[anchor_pos])
    occurrences = np.add.reduceat(
        np.diff(anchor_pos, prepend=-1) != 0, run_starts, dtype=np.int32
    )
    first_windows = window_pos[run_starts].astype(np.int32)
    run_lengths = np.diff(run_starts, append=len(text_idx)).astype(np.int32)
    return AnchorRuns(
        text_idx[run_starts],
        ngram_hashes[anchor_pos[run_starts]].view(np.int64),
        first_windows,
        run_lengths,
        occurrences,
    )


def _hash_words(
    text: bytes, starts: np.ndarray, lengths: np.ndarray, multiplier: np.uint64
) -> np.ndarray:
    """Hash all words with vectorized operations, eight bytes at a time."""
    blocks = np.ndarray(len(text), "<u8", text + bytes(7), strides=1)
    hashes = lengths.astype(np.uint64) * multiplier
    pending = np.arange(len(starts))
    while len(pending):
        mixed = (
            hashes[pending]
            ^ (blocks[starts] & _LEADING_BYTE_MASKS[np.minimum(lengths, 8)])
        ) * multiplier
        hashes[pending] = mixed ^ (mixed >> np.uint64(29))
        remaining_idx = np.flatnonzero(lengths > 8)
        pending = pending[remaining_idx]
        starts = starts[remaining_idx] + 8
        lengths = lengths[remaining_idx] - 8
    return hashes


def _sliding_argmin(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return the argmin of each window of ``width`` hashes, comparing the upper 32 bits and taking the first on ties."""
    minima = (hashes & ~_LOW_32_BITS_MASK) | np.arange(len(hashes), dtype=np.uint64)
    span = 1
    while span < width:
        step = min(span, width - span)
        minima = np.minimum(minima[:-step], minima[step:])
        span = span + step
    return (minima & _LOW_32_BITS_MASK).view(np.int64)
