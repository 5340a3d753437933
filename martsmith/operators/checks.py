"""Data quality checks. Each takes a DataFrame and returns the failures, so a passing check returns no rows."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from datetime import date, datetime, timedelta
from decimal import Decimal
from functools import reduce
from itertools import combinations
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_join,
    avg,
    col,
    count,
    create_map,
    desc,
    explode,
    lit,
    struct,
    substring_index,
    when,
)

from martsmith.functions.numbers import CENT, exceeds_threshold, sample_stddev, z_score
from martsmith.functions.rules import out_of_range
from martsmith.functions.times import is_weekend
from martsmith.operators.duplicates import repeated_keys
from martsmith.operators.frames import Keys, explode_records, key_list, alias_columns
from martsmith.operators.joins import Salting, lookup, with_match_flag


def not_null(rows: DataFrame, column: str) -> DataFrame:
    """Return rows where ``column`` is null."""
    return rows.filter(col(column).isNull())


def unique(rows: DataFrame, column: str) -> DataFrame:
    """Return duplicate non-null values with their ``row_count``."""
    return repeated_keys(rows.filter(col(column).isNotNull()), column)


def find_duplicate_combinations(rows: DataFrame, columns: Keys) -> DataFrame:
    """Return duplicate combinations of ``columns`` with their ``row_count``."""
    return repeated_keys(rows, columns)


def primary_key(rows: DataFrame, columns: Keys) -> DataFrame:
    """Return keys that are duplicated or contain a null, with their ``row_count``, in a single pass."""
    key_counts = rows.groupBy(*key_list(columns)).agg(count("*").alias("row_count"))
    return key_counts.filter((col("row_count") > 1) | any_null(columns))


def accepted_values(
    rows: DataFrame, column: str, values: Iterable[object]
) -> DataFrame:
    """Return distinct non-null values that are not in ``values``, with their ``row_count``."""
    return _value_counts(rows.filter(~col(column).isin(*values)), column)


def find_out_of_range_rows(
    rows: DataFrame, column: str, min_value: float, max_value: float
) -> DataFrame:
    """Return rows where ``column`` is below ``min_value`` or above ``max_value``."""
    return rows.filter(out_of_range(col(column), min_value, max_value))


def find_most_common_values(rows: DataFrame, column: str, top: int) -> DataFrame:
    """Return the ``top`` most common non-null values with their ``row_count``, breaking ties by ascending value."""
    value_counts = _value_counts(rows.filter(col(column).isNotNull()), column)
    return value_counts.orderBy(desc("row_count"), column).limit(top)


def most_common_in(
    rows: DataFrame, column: str, values: Iterable[object], top: int = 1
) -> DataFrame:
    """Return any of the ``top`` most common values that are not in ``values``."""
    return find_most_common_values(rows, column, top).filter(~col(column).isin(*values))


def not_negative(rows: DataFrame, column: str) -> DataFrame:
    """Return rows where ``column`` is negative."""
    return rows.filter(col(column) < 0)


def agrees_with(
    rows: DataFrame, column: str, other: str, tolerance: Decimal = CENT
) -> DataFrame:
    """Return rows where two amounts differ by more than ``tolerance``, with the absolute ``difference``."""
    diff_df = rows.withColumn("difference", F.abs(col(column) - col(other)))
    return diff_df.filter(col("difference") > tolerance)


def find_rule_violations(
    rows: DataFrame, key: str, rules: Mapping[str, tuple[Column, Column]]
) -> DataFrame:
    """Return ``key``, ``rule`` and ``value`` for each violation. Each rule is a (value, is_violated) pair."""
    records = (
        {"rule": lit(name), "value": value, "broken": is_violated}
        for name, (value, is_violated) in rules.items()
    )
    invalid_df = rows.filter(
        reduce(or_, (is_violated for _, is_violated in rules.values()))
    )
    return (
        invalid_df.select(key, explode_records(records)).filter("broken").drop("broken")
    )


def business_days(rows: DataFrame, column: str) -> DataFrame:
    """Return rows dated on a Saturday or Sunday."""
    return rows.filter(is_weekend(column))


def row_age(
    rows: DataFrame, column: str, now: datetime, at_most: timedelta
) -> DataFrame:
    """Return rows whose timestamp is more than ``at_most`` before ``now``."""
    return rows.filter(col(column) < now - at_most)


def recent_data(rows: DataFrame, column: str, as_of: date, days: int) -> DataFrame:
    """Return one failure row if no date falls within the ``days`` up to ``as_of``. Future dates are ignored."""
    recent_df = rows.filter(col(column).between(as_of - timedelta(days=days), as_of))
    return recent_df.agg(count("*").alias("recent_rows")).filter(
        col("recent_rows") == 0
    )


def relationship(rows: DataFrame, column: str, to: DataFrame, field: str) -> DataFrame:
    """Check referential integrity: return non-null values missing from ``to[field]``, with their ``row_count``.

    Values are aggregated before the anti join, so each distinct value is joined only once.
    """
    value_counts = _value_counts(rows.filter(col(column).isNotNull()), column)
    return value_counts.join(to.select(col(field).alias(column)), column, "left_anti")


def find_foreign_key_violations(
    rows: DataFrame,
    columns: Sequence[str],
    to: DataFrame,
    referenced_columns: Sequence[str],
) -> DataFrame:
    """Return rows whose composite foreign key has no match in ``to``, with an ``is_certain`` flag.

    A row with nulls never matches, but it might if the values were known. It is a certain violation only if
    no referenced key matches all of its non-null values, as with SQL's ``NOT IN``. Spark would run that as a
    nested loop join. To use an equi-join instead, each referenced key is expanded into all of its null-masked
    variants. ``referenced_columns`` should therefore be few, and they must not contain nulls.
    """
    columns = list(columns)
    referenced_keys = to.select(
        *alias_columns(**dict(zip(columns, referenced_columns, strict=True)))
    )
    keyed_df = rows.withColumn("_pattern", struct(*columns))
    salting = Salting(rows.columns, origin=keyed_df)
    unmatched_df = lookup(
        keyed_df, referenced_keys, columns, "left_anti", salting=salting
    )

    masked_keys = [
        struct(
            *(
                when(lit(name in unmasked_columns), col(name)).alias(name)
                for name in columns
            )
        )
        for size in range(len(columns))
        for unmasked_columns in combinations(columns, size)
    ]
    patterns_df = referenced_keys.select(
        explode(array(*masked_keys)).alias("_pattern")
    ).distinct()
    flagged_df = with_match_flag(
        unmatched_df, patterns_df, "_pattern", "_fits", salting
    )
    return flagged_df.select(*rows.columns, (~col("_fits")).alias("is_certain"))


def find_outliers(rows: DataFrame, column: str, limit: float = 3) -> DataFrame:
    """Return rows more than ``limit`` standard deviations from the mean, with the statistics and ``z_score``."""
    value = col(column).cast("double")
    statistics = rows.agg(
        struct(*alias_columns(mean=avg(value), stddev=sample_stddev(value)))
    ).scalar()
    with_stats_df = rows.withColumn("_statistics", statistics).select(
        *rows.columns,
        *alias_columns(
            mean_value="_statistics.mean", stddev_value="_statistics.stddev"
        ),
    )
    abs_z_score = F.abs(z_score(value, col("mean_value"), col("stddev_value")))
    return with_stats_df.withColumn("z_score", abs_z_score).filter(
        exceeds_threshold(col("z_score"), limit)
    )


def find_invalid_prefixes(
    rows: DataFrame, column: str, by: str, allowed: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Return rows whose ``prefix`` (the code before its first hyphen) is not allowed for their value of ``by``.

    ``allowed_prefixes`` lists the valid prefixes, or is null if ``allowed`` has no entry for that value.
    """
    prefix_map = create_map(
        *(
            lit(item)
            for group, prefixes in allowed.items()
            for item in (group, sorted(prefixes))
        )
    )
    allowed_prefixes = prefix_map[col(by)]
    with_prefix_df = rows.withColumns(
        {
            "prefix": substring_index(column, "-", 1),
            "allowed_prefixes": array_join(allowed_prefixes, ", "),
        }
    )
    return with_prefix_df.filter(
        ~array_contains(allowed_prefixes, col("prefix")).eqNullSafe(True)
    )


def any_null(columns: Keys) -> Column:
    """Return a predicate that is true if any of the columns is null."""
    return reduce(or_, (col(name).isNull() for name in key_list(columns)), lit(False))


def _value_counts(rows: DataFrame, column: str) -> DataFrame:
    return rows.groupBy(column).agg(count("*").alias("row_count"))
