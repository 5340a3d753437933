"""Check and unique constraints, which a database would enforce on insert but file-based storage does not."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit

from martsmith.functions.labels import all_matching_labels
from martsmith.operators import checks
from martsmith.operators.joins import Salting, with_match_flag
from martsmith.sources.scratch import materialize


class ValidationResult(NamedTuple):
    """Rows accepted for loading, and quarantined rows with their violations listed in ``broken_rules``."""

    accepted: DataFrame
    quarantined: DataFrame


@dataclass(frozen=True)
class Constraints:
    """Named SQL ``conditions`` that every row must satisfy, and columns whose values must be ``unique``.

    ``generated`` maps generated columns to their SQL expressions. A column present in the input must equal its
    expression, and a missing one is computed. As in a database, a condition that evaluates to null is not a
    violation and nulls are never duplicates.
    """

    conditions: Mapping[str, str] = field(default_factory=dict)
    unique: Sequence[str] = ()
    generated: Mapping[str, str] = field(default_factory=dict)

    def screen(self, df: DataFrame) -> ValidationResult:
        """Split rows into accepted and quarantined. All rows sharing a value in a unique column are quarantined."""
        violations = {
            name: ~expr(condition) for name, condition in self.conditions.items()
        }
        for column, expression in self.generated.items():
            if column in df.columns:
                violations[f"generated_{column}"] = col(column) != expr(expression)
            else:
                df = df.withColumn(column, expr(expression))
        flagged_df = df
        salting = Salting(df.columns, origin=df)
        for column in self.unique:
            flagged_df = with_match_flag(
                flagged_df,
                checks.unique(df, column),
                column,
                f"_{column}_repeats",
                salting,
            )
            violations[f"unique_{column}"] = col(f"_{column}_repeats")
        if self.unique:
            # Materialize so the joins are not recomputed for each of the two outputs.
            flagged_df = materialize(flagged_df)

        is_invalid = reduce(or_, violations.values(), lit(False)).eqNullSafe(True)
        return ValidationResult(
            accepted=flagged_df.filter(~is_invalid).select(*df.columns),
            quarantined=flagged_df.filter(is_invalid).select(
                *df.columns, all_matching_labels(violations).alias("broken_rules")
            ),
        )
