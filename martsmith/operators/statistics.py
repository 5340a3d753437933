"""Column statistics for distribution checks: exact, or sketch-based when a sort is too expensive.

Each exact function returns one row with the ``value_count`` of non-null values and the ``observed`` statistic,
which is null if there are too few values.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    hll_sketch_agg,
    hll_sketch_estimate,
    least,
    lit,
    min_by,
    percentile_approx,
    struct,
    try_divide,
)
from pyspark.sql.types import StringType

from martsmith.functions.numbers import exact_mean, sample_stddev
from martsmith.operators.frames import explode_records, alias_columns
from martsmith.operators.ranking import exact_quantile

# The relative rank error of an approximate quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000
# The HyperLogLog sketch has 2**15 registers: 32 KB, with a standard error of 0.6%.
DISTINCT_SKETCH_BITS = 15


def mean(df: DataFrame, column: str) -> DataFrame:
    """Compute the arithmetic mean."""
    return df.agg(
        *alias_columns(value_count=count(column), observed=exact_mean(column))
    )


def stddev(df: DataFrame, column: str) -> DataFrame:
    """Compute the sample standard deviation."""
    return df.agg(
        *alias_columns(
            value_count=count(column),
            observed=sample_stddev(col(column).cast("double")),
        )
    )


def quantile(df: DataFrame, column: str, probability: float) -> DataFrame:
    """Compute a linearly interpolated quantile; a probability of 0.5 gives the median."""
    return exact_quantile(df, column, probability).withColumnRenamed(
        "quantile", "observed"
    )


def mode(df: DataFrame, column: str) -> DataFrame:
    """Compute the most frequent numeric value, choosing the smallest on a tie."""
    counts_df = df.filter(col(column).isNotNull()).groupBy(column).count()
    mode_value = min_by(column, struct(-col("count"), column))
    return counts_df.agg(
        *alias_columns(
            value_count=coalesce(F.sum("count"), lit(0)),
            observed=mode_value.cast("double"),
        )
    )


def check_bounds(statistic_df: DataFrame, lower: float, upper: float) -> DataFrame:
    """Add the inclusive bounds and a ``passed`` flag to a statistic. A null statistic fails."""
    passed = col("observed").between(lower, upper).eqNullSafe(True)
    return statistic_df.select(
        "*",
        *alias_columns(
            min_value=lit(float(lower)), max_value=lit(float(upper)), passed=passed
        ),
    )


def estimate_quantiles(
    df: DataFrame, column: str, group_by: Column, probabilities: Mapping[str, float]
) -> DataFrame:
    """Compute each group's exact count, min and max, and estimate its quantiles from one small mergeable sketch."""
    quantiles = percentile_approx(
        column, list(probabilities.values()), QUANTILE_ACCURACY
    )
    return df.groupBy(group_by).agg(
        *alias_columns(value_count=count(column), min_value=F.min(column)),
        *(quantiles[index].alias(name) for index, name in enumerate(probabilities)),
        F.max(column).alias("max_value"),
    )


def estimate_uniqueness(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the non-null count and approximate distinct count of each integer or string column.

    Uses a single scan and shuffles no input rows.
    """

    def build_counts_struct(name: str) -> Column:
        estimate = hll_sketch_estimate(hll_sketch_agg(name, DISTINCT_SKETCH_BITS))
        if isinstance(df.schema[name].dataType, StringType):
            # The sketch ignores empty strings, which count as a distinct value here.
            estimate += least(count_if(col(name) == ""), lit(1))
        return struct(
            *alias_columns(values=count(name), distinct=least(estimate, count(name)))
        ).alias(name)

    records = (
        {
            "column_name": lit(name),
            "value_count": f"{name}.values",
            "distinct_estimate": f"{name}.distinct",
        }
        for name in columns
    )
    percentage = try_divide(col("distinct_estimate") * 100.0, col("value_count"))
    return (
        df.agg(*map(build_counts_struct, columns))
        .select(explode_records(records))
        .withColumn("uniqueness_percentage", percentage)
    )
