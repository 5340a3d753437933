"""Many-to-one joins that handle skewed join keys.

No broadcast hints are used: Spark broadcasts the lookup table when its size is under the session's
threshold. Otherwise both sides are shuffled, and skew is mitigated in two ways: hot keys are salted, and
adaptive query execution (AQE) splits any partition that is still oversized. Joins where both sides are
unique on the join key cannot be skewed and use ``DataFrame.join``.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from martsmith.operators.frames import Keys, key_list

# A key is hot if it accounts for at least this share of the rows, so there are at most 50 hot keys.
HOT_KEY_MIN_SHARE = 0.02
SALTS_PER_PARTITION = 8
# Require a minimum count in the sample to filter out sampling noise.
SAMPLED_SHARE, LEAST_SIGHTINGS = 0.01, 5

# Hot keys are cached per DataFrame and join key until the DataFrame is garbage collected.
_hot_key_cache = WeakKeyDictionary()


@dataclass(frozen=True)
class Salting:
    """Configuration for spreading a hot key's rows across tasks by hashing their ``row_id`` columns.

    The salt must be deterministic so that a retried task sends every row to the same partition. Hot keys are
    detected by sampling. If the input is the result of a join, set ``origin`` to its source table to avoid
    recomputing that join just to sample it.
    """

    row_id: Keys
    origin: DataFrame | None = None

    def as_in(self, origin: DataFrame) -> Salting:
        """Return a copy that samples hot keys from ``origin``."""
        return Salting(self.row_id, origin)

    def row_hash(self) -> Column:
        return xxhash64(*key_list(self.row_id))


def lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    on: Keys,
    how: str = "left",
    where: Column | None = None,
    null_matches: bool = False,
    salting: Salting | None = None,
) -> DataFrame:
    """Join ``df`` to ``lookup_df``, which has one or a few rows per key. ``where`` adds a join condition.

    The join also matches on a salted key (``_lane``), which for a regular key is just its hash. A hot key's
    rows are spread across many salted keys, and its ``lookup_df`` rows are replicated for each of them.

    The extra key is needed even without hot keys. AQE only splits a partition if both sides come directly from
    the join's own shuffle and no later step relies on that partitioning. Grouping by the join key just before
    or after would silently prevent this. The extra key gives the join a partitioning no adjacent step shares.
    """
    keys = key_list(on)
    key_aliases = {key: f"_{key}_in_table" for key in keys}
    left_hash = _key_hash([col(key) for key in keys])
    right_hash = _key_hash(
        [
            col(alias).try_cast(df.schema[key].dataType)
            for key, alias in key_aliases.items()
        ]
    )

    if salting and (
        hot_hashes := _find_hot_key_hashes(
            df if salting.origin is None else salting.origin, tuple(keys)
        )
    ):
        num_salts = SALTS_PER_PARTITION * int(
            df.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        salt = pmod(salting.row_hash(), lit(num_salts))
        left_hash += when(left_hash.isin(hot_hashes), salt).otherwise(0)
        max_salted_hash = right_hash + when(
            right_hash.isin(hot_hashes), num_salts - 1
        ).otherwise(0)
        right_hash = explode(sequence(right_hash, max_salted_hash))

    key_pairs = [(col(key), col(alias)) for key, alias in key_aliases.items()]
    conditions = [
        left.eqNullSafe(right) if null_matches else left == right
        for left, right in key_pairs
    ]
    conditions += [left_hash == col("_lane"), lit(True) if where is None else where]
    salted_lookup_df = lookup_df.withColumnsRenamed(key_aliases).withColumn(
        "_lane", right_hash
    )
    return df.join(salted_lookup_df, conditions, how).drop(
        *key_aliases.values(), "_lane"
    )


def with_match_flag(
    df: DataFrame,
    lookup_df: DataFrame,
    on: Keys,
    flag_column: str,
    salting: Salting | None = None,
) -> DataFrame:
    """Add a boolean column for whether each row's key exists in ``lookup_df``, which must be unique on that key."""
    flagged_keys_df = lookup_df.select(*key_list(on), lit(True).alias(flag_column))
    return lookup(df, flagged_keys_df, on, salting=salting).withColumn(
        flag_column, col(flag_column).isNotNull()
    )


def aggregate_per_key(
    df: DataFrame,
    key: str,
    aggregate: Callable[[DataFrame], DataFrame],
    origin: DataFrame | None = None,
) -> DataFrame:
    """Apply ``aggregate``, a chain of groupings that all include ``key``, with one shuffle for most rows.

    A grouping that barely reduces the row count reshuffles nearly all the data. Repartitioning by the key first
    avoids those shuffles. Keys too large for one task, detected by sampling ``df`` or its ``origin``, are
    aggregated separately with one shuffle per grouping to spread them across tasks.
    """
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    is_hot = is_hot_key(
        df if origin is None else origin,
        key,
        min(HOT_KEY_MIN_SHARE, 1 / num_partitions),
    )
    return aggregate(df.filter(~is_hot).repartition(key)).unionByName(
        aggregate(df.filter(is_hot))
    )


def is_hot_key(df: DataFrame, key: str, share: float) -> Column:
    """Return a non-null predicate for ``key`` values that make up at least ``share`` of a sample of ``df``."""
    return _key_hash([col(key)]).isin(_find_hot_key_hashes(df, (key,), share))


def _key_hash(key_columns: list[Column]) -> Column:
    return F.hash(*key_columns).cast("bigint")


def _find_hot_key_hashes(
    df: DataFrame, keys: tuple[str, ...], share: float = HOT_KEY_MIN_SHARE
) -> list[int]:
    """Return the hashes of hot keys in a sample. Sampling errors affect only partitioning, not results."""
    cache = _hot_key_cache.setdefault(df, {})
    if (keys, share) not in cache:
        sample_df = df.select(
            _key_hash([col(key) for key in keys]).alias("hash")
        ).sample(SAMPLED_SHARE, seed=0)
        counts = dict(
            sample_df.rollup("hash")
            .count()
            .orderBy(desc("count"))
            .take(1 + round(1 / share))
        )
        min_count = max(share * counts.pop(None, 0), LEAST_SIGHTINGS)
        cache[keys, share] = sorted(
            key_hash for key_hash, count in counts.items() if count >= min_count
        )
    return cache[keys, share]
