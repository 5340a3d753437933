"""Mix sources to target weights by upsampling or downsampling their documents.

Each document is included floor(rate) times, plus one extra copy decided by a hash-based Bernoulli draw. This meets
the target only in expectation: a few long documents can make a small source miss it by 50%. Several seeds are
therefore evaluated per source and the one closest to the target is used, as in rejective sampling (Fuller, "Some
design properties of a rejective sampling procedure", 2009). The probability of an extra copy stays close to the
fractional part of the rate, unless the document accounts for a large share of its source.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_repeat,
    asc_nulls_last,
    coalesce,
    col,
    count,
    explode,
    floor,
    least,
    lit,
    shiftrightunsigned,
    struct,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from martsmith.llm.runtime import CheckpointWorkspace
from martsmith.llm.skew import skew_join
from martsmith.llm.spans import text_or_empty, split_words
from martsmith.operators.frames import alias_columns
from martsmith.operators.ranking import with_global_row_number
from martsmith.sources.scratch import materialize

# Adds a ``weight`` column to a DataFrame with one row per ``source``.
WeightFunction = Callable[[DataFrame], DataFrame]


def weights_by_source(
    weights: Mapping[str | None, float], others: float = 0.0
) -> WeightFunction:
    """Assign weights by source name. A ``None`` key matches the null source; unlisted sources get ``others``."""
    _validate_weights([*weights.values(), others])
    cases = [
        when(col("source").eqNullSafe(name), float(weight))
        for name, weight in weights.items()
    ]
    return lambda sources: sources.withColumn(
        "weight", coalesce(*cases, lit(float(others)))
    )


def round_robin_weights(weights: Sequence[float]) -> WeightFunction:
    """Assign weights round-robin to sources sorted by code point, nulls last."""
    _validate_weights(weights)

    def assign_weights(sources: DataFrame) -> DataFrame:
        ranked = with_global_row_number(sources, [asc_nulls_last("source")]).rows
        weight_idx = ((col("position") - 1) % len(weights)).cast("int")
        return ranked.withColumn(
            "weight", lit([float(weight) for weight in weights])[weight_idx]
        ).drop("position")

    return assign_weights


def word_count() -> Column:
    """Return the word count, or 0 for null text. This is the default measure of document size."""
    return F.size(split_words(text_or_empty())).cast("bigint")


def compute_sampling_rates(
    docs: DataFrame,
    weight_fn: WeightFunction,
    size: Column | None = None,
    share: float = 1.0,
    max_repeats: float = 3.0,
    seeds: Sequence[int] = range(64),
) -> DataFrame:
    """Compute ``documents``, ``source_size``, ``weight``, ``target``, ``rate`` and ``seed`` for each ``source``.

    A budget of ``share`` times the corpus size is allocated to sources by weight. Each target is capped at
    ``max_repeats`` times the source size, and the excess is redistributed until no source exceeds its cap. The rate
    is target / source size. The seed is the one in ``seeds`` whose sample is closest to the target, with ties broken
    by the smallest seed.

    ``size`` is the document size expression and defaults to the word count. Null is treated as a regular source. A
    source with zero size or weight gets a target and rate of zero. The texts are read once. The result stays
    distributed, so it scales to high-cardinality sources such as web hosts.
    """
    if not seeds:
        raise ValueError("at least one seed must be given")
    with CheckpointWorkspace() as workspace:
        size = zeroifnull(word_count() if size is None else size)
        doc_sizes = workspace.store(
            docs.select("doc_id", *alias_columns(key=struct("source"), size=size))
        )
        sources = workspace.store(
            doc_sizes.groupBy("key").agg(
                *alias_columns(documents=count("*"), source_size=F.sum("size"))
            )
        )
        sources = weight_fn(sources.select("key.source", "*"))
        sources = sources.withColumn("limit", col("source_size") * float(max_repeats))
        target = least(
            "limit", col("weight") * _compute_size_per_weight(sources, share)
        )
        rate = least(
            coalesce(try_divide(target, col("source_size")), lit(0.0)),
            lit(float(max_repeats)),
        )
        rates = workspace.store(
            sources.withColumns({"target": target, "rate": rate}).drop("limit")
        )
        best_seeds = _select_best_seeds(
            skew_join(doc_sizes, rates, "key", "documents"), seeds
        )
        return materialize(rates.join(best_seeds, "key").drop("key"))


def with_copy_counts(
    docs: DataFrame, rates: DataFrame, seed: int | None = None
) -> DataFrame:
    """Add ``copies``, each row's count in the mix, along with its source's ``source_size``, ``target`` and ``rate``.

    Each row gets floor(rate) copies, plus one more with probability equal to the fractional part of the rate.
    Sampling hashes ``doc_id`` with the source's seed, or with ``seed`` if provided. It is therefore deterministic
    across reruns and task retries, and rows in a source that share an id (including null) get the same count. Sources
    missing from ``rates`` get zero copies. Rows from the largest sources are not shuffled.
    """
    keyed_docs = docs.select(struct("source").alias("key"), struct("*").alias("row"))
    docs_with_rates = skew_join(
        keyed_docs,
        rates.withColumn("key", struct("source")),
        "key",
        "documents",
        "left",
    )
    rate = coalesce("rate", lit(0.0))
    new_columns = {
        "source_size": col("source_size"),
        "target": col("target"),
        "rate": rate,
    }
    has_extra_copy = _is_sampled(
        col("row.doc_id"), col("seed") if seed is None else lit(seed), rate % 1
    )
    new_columns["copies"] = floor(rate) + has_extra_copy.cast("bigint")
    row = col("row")
    for name, value in new_columns.items():
        row = row.withField(name, value)
    return docs_with_rates.select(row.alias("row")).select("row.*")


def mix(docs: DataFrame, rates: DataFrame, seed: int | None = None) -> DataFrame:
    """Return the mixed corpus, repeating each row unchanged according to ``with_copy_counts``."""
    docs_with_counts = with_copy_counts(
        docs.select("doc_id", "source", struct("*").alias("row")), rates, seed
    )
    return docs_with_counts.select(
        "row", explode(array_repeat(lit(0), col("copies").cast("int")))
    ).select("row.*")


def _is_sampled(doc_id: Column, seed: Column, probability: Column) -> Column:
    return shiftrightunsigned(
        xxhash64(doc_id, seed.cast("bigint")), 11
    ) < probability * float(1 << 53)


def _select_best_seeds(docs_with_rates: DataFrame, seeds: Sequence[int]) -> DataFrame:
    """Select the ``seed`` whose sample is closest to the target size for each source.

    All seeds are evaluated in a single aggregation, which shuffles one row per source per task.
    """
    docs_with_rates = docs_with_rates.select(
        "key", "doc_id", "size", (col("rate") % 1).alias("chance")
    )
    expected_size = F.sum("size") * F.max("chance")

    def evaluate_seed(seed: Column) -> Column:
        sampled_size = F.sum(
            when(
                _is_sampled(col("doc_id"), seed, col("chance")), col("size")
            ).otherwise(0)
        )
        return struct(
            *alias_columns(miss=F.abs(sampled_size - expected_size), seed=seed)
        )

    seed_errors = array(*(evaluate_seed(lit(seed).cast("bigint")) for seed in seeds))
    return docs_with_rates.groupBy("key").agg(
        array_min(seed_errors)["seed"].alias("seed")
    )


def _compute_size_per_weight(sources: DataFrame, share: float) -> float:
    """Compute the target size per unit weight, iteratively redistributing excess from capped to uncapped sources."""
    size_per_weight = 0.0
    while True:
        is_capped = col("limit") <= col("weight") * size_per_weight
        capped_size = F.sum(when(is_capped, col("limit")).otherwise(0.0))
        uncapped_weight = F.sum(when(~is_capped, col("weight")))
        next_estimate = sources.agg(
            try_divide(
                F.sum("source_size") * float(share) - capped_size, uncapped_weight
            )
        ).first()[0]
        if next_estimate is None or next_estimate <= size_per_weight:
            return size_per_weight
        size_per_weight = next_estimate


def _validate_weights(weights: Sequence[float]) -> None:
    if not weights or min(weights) < 0:
        raise ValueError("weights must be given and none may be negative")
