"""Join and sampling helpers whose cost is unaffected by key skew."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, desc, lit, pmod, xxhash64

MAX_BROADCAST_KEYS = 20_000


def skew_join(
    df: DataFrame,
    lookup: DataFrame,
    key: str,
    count_col: str,
    how: str = "inner",
    hot_keys: int = MAX_BROADCAST_KEYS,
) -> DataFrame:
    """Join ``df`` to a narrow ``lookup`` with one row per key, whose ``count_col`` is that key's row count in ``df``.

    The ``hot_keys`` most frequent keys use a broadcast join to avoid a shuffle. The remaining rows are shuffled, and
    none of their keys can account for more than ``1 / hot_keys`` of all rows. Both sides are read twice and should
    be materialized. ``how`` is ``inner`` or ``left``.
    """
    hot_lookup = broadcast(lookup.orderBy(desc(count_col), key).limit(hot_keys))
    return df.join(hot_lookup, key).unionByName(
        df.join(hot_lookup, key, "left_anti").join(lookup, key, how)
    )


def bounded_sample(
    df: DataFrame, key: Column | str, max_rows: int, total_rows: int, seed: int = 0
) -> DataFrame:
    """Deterministically sample at most ``max_rows`` of ``total_rows``, selected and ordered by a hash of the key."""
    key_hash = xxhash64(key, lit(seed))
    # Prefilter so that each partition does not contribute ``max_rows`` rows to the final sort.
    return (
        df.filter(pmod(key_hash, lit(max(total_rows, 1))) < 2 * max_rows + 50)
        .orderBy(key_hash)
        .limit(max_rows)
    )
