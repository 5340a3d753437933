"""Expressions for money, ratios and dispersion. Money uses decimal types, so sums don't depend on row order."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, lit, stddev_samp, try_divide, when

CENT = Decimal("0.01")
MONEY_TOTAL_TYPE = "decimal(20,2)"


def cents_to_units(cents: Column) -> Column:
    """Convert integer cents to an exact decimal amount in currency units."""
    return (cents.cast("decimal(12,0)") * lit(CENT)).cast("decimal(12,2)")


def money_sum(amount: Column | str) -> Column:
    """Aggregate function: return the exact sum of the amounts, or null if there are none."""
    return F.sum(amount).cast(MONEY_TOTAL_TYPE)


def exact_mean(amount: Column | str) -> Column:
    """Aggregate function: return the mean as a double, computed from the exact sum.

    ``avg`` would round decimals to six places.
    """
    return try_divide(F.sum(amount).cast("double"), count(amount))


def rounded_ratio(numerator: Column, denominator: Column) -> Column:
    """Divide counts or amounts, rounding half away from zero to two places. Division by zero returns null.

    With these operand types Spark divides to 20 decimal places, so a near tie is never rounded as an exact tie.
    """
    return F.round(
        try_divide(numerator.cast("decimal(18,2)"), denominator.cast("decimal(17,2)")),
        2,
    )


def percentage(part: Column, total: Column) -> Column:
    """Return ``100 * part / total``, rounded exactly to two decimal places."""
    return rounded_ratio(part * 100, total)


def sample_stddev(value: Column) -> Column:
    """Aggregate function: return the sample standard deviation, exactly 0 for equal values under any partitioning."""
    all_equal = (count(value) > 1) & (F.min(value) == F.max(value))
    return when(all_equal, 0.0).otherwise(stddev_samp(value))


def z_score(value: Column, mean: Column, stddev: Column) -> Column:
    """Return the signed distance from the mean in standard deviations, or null if ``stddev`` is zero or null."""
    return try_divide(value.cast("double") - mean, stddev)


def exceeds_threshold(score: Column, threshold: float) -> Column:
    """Check whether the absolute score exceeds the threshold beyond floating-point tolerance. Null returns false."""
    return coalesce(F.abs(score) > threshold * (1 + 1e-12), lit(False))
