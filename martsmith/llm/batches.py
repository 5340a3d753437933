"""Utilities for splitting Arrow batches into chunks that fit in task memory, and related index arithmetic."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from martsmith.llm.runtime import TARGET_CHUNK_BYTES, Batches


def split_batches_by_size(batches: Batches, column: str) -> Batches:
    """Split batches into chunks with about 1 MB of a text column each, plus at most one oversized value."""
    for batch in batches:
        for start, end in split_balanced_ranges(
            pc.binary_length(batch[column]).fill_null(0).to_numpy(), TARGET_CHUNK_BYTES
        ):
            yield batch[start:end]


def rebatch_by_key(batches: Batches, key: str, rows: int) -> Iterator[pa.Table]:
    """Regroup batches already sorted by ``key`` into tables of about ``rows`` rows, keeping each key in one table."""
    buffer, row_count = [], 0
    for batch in batches:
        starts = find_run_starts(batch[key].to_numpy())
        if row_count + len(batch) >= rows and len(starts) > 1:
            yield pa.Table.from_batches([*buffer, batch[: starts[-1]]])
            buffer = []
            row_count = 0
            batch = batch[starts[-1] :]
        buffer.append(batch)
        row_count += len(batch)
    if row_count:
        yield pa.Table.from_batches(buffer)


def split_balanced_ranges(
    sizes: np.ndarray, target_size: int
) -> Iterator[tuple[int, int]]:
    """Return consecutive index ranges, each with a total size of about ``target_size``."""
    return pairwise(
        [*find_run_starts(np.cumsum(sizes) // target_size).tolist(), len(sizes)]
    )


def find_run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal rows."""
    is_start = np.zeros(len(columns[0]), bool)
    is_start[:1] = True
    for values in columns:
        is_start[1:] |= values[1:] != values[:-1]
    return np.flatnonzero(is_start)


def positions_in_runs(*columns: np.ndarray) -> np.ndarray:
    """Return each row's zero-based position within its run of equal rows."""
    starts = find_run_starts(*columns)
    row_count = len(columns[0])
    return np.arange(row_count) - np.repeat(starts, np.diff(starts, append=row_count))
