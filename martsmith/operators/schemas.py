"""Schema comparison and data contract enforcement."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Any, NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, count_if
from pyspark.sql.types import StructType

from martsmith.errors import MartsmithError
from martsmith.operators.checks import any_null
from martsmith.operators.frames import Keys, key_list
from martsmith.sources.tables import Commit, Snapshot, Table

ADDED = "column_added"
REMOVED = "column_removed"
RETYPED = "type_changed"


class ColumnChange(NamedTuple):
    """A column-level difference between two schemas. The type is ``None`` on the side missing the column."""

    column_name: str
    change: str
    old_type: str | None
    new_type: str | None

    def __str__(self) -> str:
        return f"{self.column_name}: {self.change} ({self.old_type} -> {self.new_type})"


def get_column_types(schema: StructType | str) -> dict[str, str]:
    """Map lowercase column names to type names, so comparisons ignore column order, case and nullability."""
    fields = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return {field.name.lower(): field.dataType.simpleString() for field in fields}


def diff_schemas(
    old_types: dict[str, str], new_types: dict[str, str]
) -> list[ColumnChange]:
    """Compare two ``get_column_types`` results. A renamed column is reported as a removal and an addition."""
    changes = []
    for name in sorted(old_types.keys() | new_types.keys()):
        old_type = old_types.get(name)
        new_type = new_types.get(name)
        if old_type != new_type:
            change = (
                ADDED if old_type is None else REMOVED if new_type is None else RETYPED
            )
            changes.append(ColumnChange(name, change, old_type, new_type))
    return changes


@dataclass(frozen=True)
class ContractResult:
    """The result of validating a DataFrame against a model contract."""

    row_count: int
    schema_errors: list[ColumnChange]
    null_rows: int
    null_columns: list[str]
    repeated_keys: int
    key_columns: list[str]

    def problems(self) -> list[str]:
        """Return one message per violation, naming the affected columns. The list is empty if validation passed."""
        messages = [str(change) for change in self.schema_errors]
        if self.null_rows:
            messages.append(
                f"{', '.join(self.null_columns)}: null in {self.null_rows} rows"
            )
        if self.repeated_keys:
            messages.append(
                f"{', '.join(self.key_columns)}: {self.repeated_keys} values are repeated"
            )
        return messages


class ContractViolation(MartsmithError):
    """Raised when data violates a model contract. ``compliance`` holds the validation result."""

    def __init__(self, result: ContractResult):
        super().__init__("; ".join(result.problems()))
        self.compliance = result


@dataclass(frozen=True)
class ModelContract:
    """A model's primary key, additional not-null columns and, optionally, its exact schema."""

    primary_key: Keys
    not_null: Sequence[str] = ()
    schema: str | None = None

    def inspect(self, df: DataFrame) -> ContractResult:
        """Validate ``df`` against the contract in one pass over the constrained columns."""
        expected_types = get_column_types(self.schema or df.schema)
        schema_errors = diff_schemas(expected_types, get_column_types(df.schema))
        missing_columns = {
            error.column_name for error in schema_errors if error.change == REMOVED
        }
        keys = [
            name for name in key_list(self.primary_key) if name not in missing_columns
        ]
        required = [
            *keys,
            *(name for name in self.not_null if name not in missing_columns),
        ]
        per_key_df = df.groupBy(*keys).agg(
            count("*").alias("_rows"), count_if(any_null(required)).alias("_nulls")
        )
        totals_df = per_key_df.agg(
            F.sum("_rows"), F.sum("_nulls"), count_if(col("_rows") > 1)
        )
        row_count, null_row_count, duplicate_key_count = (
            value or 0 for value in totals_df.first()
        )
        null_columns = _find_columns_with_nulls(df, required) if null_row_count else []
        return ContractResult(
            row_count,
            schema_errors,
            null_row_count,
            null_columns,
            duplicate_key_count if keys else 0,
            keys,
        )

    def enforce(self, df: DataFrame) -> None:
        """Raise ``ContractViolation`` if ``df`` violates the contract."""
        result = self.inspect(df)
        if result.problems():
            raise ContractViolation(result)

    def stage(self, table: Table, df: DataFrame) -> Snapshot:
        """Stage ``df`` for ``table``, raising ``ContractViolation`` if validation fails.

        Schema mismatches are rejected before anything is written. Row constraints are checked on the staged
        files, so the model is computed once and readers get exactly the data that was validated.
        """
        if self.schema and get_column_types(self.schema) != get_column_types(df.schema):
            self.enforce(df)
        snapshot = table.stage(df)
        try:
            self.enforce(table.read(snapshot))
        except ContractViolation:
            table.discard(snapshot)
            raise
        return snapshot

    def publish(self, table: Table, df: DataFrame, **metadata: Any) -> Commit:
        """Validate ``df`` and overwrite ``table`` with it. The table is unchanged if validation fails."""
        return table.commit(self.stage(table, df), "replace", **metadata)


def _find_columns_with_nulls(df: DataFrame, columns: Sequence[str]) -> list[str]:
    null_flags = df.agg(*(bool_or(col(name).isNull()) for name in columns)).first()
    return [name for name, has_nulls in zip(columns, null_flags) if has_nulls]
