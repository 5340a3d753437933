"""Data quality scores along four dimensions: completeness, uniqueness, validity and consistency.

Each measurement returns rows of ``quality_dimension``, ``column_name``, ``total_records`` and ``quality_records``
(the number that passed). ``with_quality_scores`` converts the counts to a percentage and a pass/fail status.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    create_map,
    inline,
    lit,
    struct,
    when,
)

from martsmith.functions.numbers import CENT, percentage
from martsmith.operators.frames import alias_columns
from martsmith.operators.joins import Salting, lookup

COMPLETENESS = "completeness"
UNIQUENESS = "uniqueness"
VALIDITY = "validity"
CONSISTENCY = "consistency"

# Minimum passing percentage for each quality dimension.
PASS_THRESHOLDS = {COMPLETENESS: 95, UNIQUENESS: 100, VALIDITY: 90, CONSISTENCY: 95}


def profile_columns(
    df: DataFrame,
    complete: Sequence[str] = (),
    valid: Mapping[str, Column] | None = None,
    unique: Sequence[str] = (),
) -> DataFrame:
    """Measure completeness, validity and uniqueness of the given columns in a single scan.

    Completeness counts non-null values out of all rows. Validity counts values that satisfy their rule and
    uniqueness counts distinct values, both out of the non-null values.
    """
    measurements = [
        _measurement_columns(COMPLETENESS, name, count("*"), count(name))
        for name in complete
    ]
    measurements += [
        _measurement_columns(
            VALIDITY, name, count(name), count_if(col(name).isNotNull() & rule)
        )
        for name, rule in (valid or {}).items()
    ]
    measurements += [
        _measurement_columns(UNIQUENESS, name, count(name), count_distinct(name))
        for name in unique
    ]
    return df.agg(
        array(*(struct(*columns) for columns in measurements)).alias("all")
    ).select(inline("all"))


def measure_key_consistency(
    df: DataFrame, column: str, parent_df: DataFrame
) -> DataFrame:
    """Measure how many distinct non-null ``column`` values also exist in ``parent_df``, using one shuffle and no join."""
    union_df = (
        df.select(column, lit(True).alias("_used"))
        .union(parent_df.select(column, lit(False)))
        .dropna()
    )
    keys_df = union_df.groupBy(column).agg(
        *alias_columns(_known=bool_or(~col("_used")), _wanted=bool_or("_used"))
    )
    return keys_df.filter("_wanted").agg(
        *_measurement_columns(CONSISTENCY, column, count("*"), count_if("_known"))
    )


def measure_amount_consistency(
    df: DataFrame,
    column: str,
    parent_df: DataFrame,
    key: str,
    expected_column: str,
    tolerance: Decimal = CENT,
    salting: Salting | None = None,
) -> DataFrame:
    """Measure how many rows with a matching parent have an amount within ``tolerance`` of the parent's."""
    joined_df = lookup(
        df,
        parent_df.select(key, *alias_columns(_expected=expected_column)),
        key,
        "inner",
        salting=salting,
    )
    abs_diff = F.abs(col(column) - col("_expected"))
    return joined_df.agg(
        *_measurement_columns(
            CONSISTENCY, column, count(abs_diff), count_if(abs_diff <= tolerance)
        )
    )


def with_quality_scores(
    measurements_df: DataFrame, thresholds: Mapping[str, int] = PASS_THRESHOLDS
) -> DataFrame:
    """Add ``quality_score`` and ``quality_status``. The status uses the unrounded score and is FAIL for zero records."""
    passed = col("quality_records")
    total = col("total_records")
    threshold = create_map(
        *(lit(part) for entry in thresholds.items() for part in entry)
    )[col("quality_dimension")]
    return measurements_df.withColumns(
        {
            "quality_score": percentage(passed, total).cast("decimal(5,2)"),
            "quality_status": when(
                (total > 0) & (passed * 100 >= threshold * total), "PASS"
            ).otherwise("FAIL"),
        }
    )


def _measurement_columns(
    dimension: str, column: str, total: Column, passed: Column
) -> list[Column]:
    return alias_columns(
        quality_dimension=lit(dimension),
        column_name=lit(column),
        total_records=total,
        quality_records=passed,
    )
