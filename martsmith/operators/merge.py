"""Key-based table changes: upserts, conditional deletes and partial updates.

Both sides must have unique, non-null keys, which also rules out join skew.
"""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql.functions import col, count_if, lit, struct, when

from martsmith.operators.frames import (
    Keys,
    key_list,
    alias_columns,
    with_missing_columns,
)


@dataclass(frozen=True)
class MergeResult:
    """The merged rows, with merge metrics that are collected as the rows are written."""

    rows: DataFrame
    _observation: Observation

    def counts(self) -> dict[str, int]:
        """Return the ``inserted``, ``changed`` and ``deleted`` row counts. Call only after writing ``rows``."""
        return self._observation.get


def merge(
    target_df: DataFrame | None,
    source_df: DataFrame,
    keys: Keys,
    delete_when: Column | None = None,
    ignore_changes_in: Collection[str] = (),
) -> MergeResult:
    """Upsert ``source_df`` into ``target_df`` by key.

    Unmatched target rows are kept, with nulls in any source-only columns. A source row for which
    ``delete_when`` is true deletes the matching target row and is never inserted. Pass ``None`` as
    ``target_df`` if the table does not exist yet.
    """
    keys = key_list(keys)
    target_df = (
        source_df.limit(0)
        if target_df is None
        else with_missing_columns(target_df, source_df.schema)
    )
    value_columns = [name for name in source_df.columns if name not in keys]
    delete_condition = lit(False) if delete_when is None else delete_when
    changes_df = source_df.select(
        *keys, *alias_columns(_new=struct(*value_columns), _delete=delete_condition)
    )
    joined_df = target_df.withColumn("_stored", lit(True)).join(
        changes_df, keys, "full"
    )

    in_target = col("_stored").isNotNull()
    is_delete = col("_delete").eqNullSafe(True)
    is_upsert = col("_new").isNotNull() & ~is_delete
    compared_columns = [name for name in value_columns if name not in ignore_changes_in]
    has_changed = struct(*compared_columns) != struct(
        *(col("_new")[name].alias(name) for name in compared_columns)
    )
    observation = Observation()
    observed_df = joined_df.observe(
        observation,
        *alias_columns(
            inserted=count_if(is_upsert & ~in_target),
            changed=count_if(is_upsert & in_target & has_changed),
            deleted=count_if(is_delete & in_target),
        ),
    )
    return MergeResult(
        observed_df.filter(~is_delete).select(
            *_updated_columns(target_df, value_columns)
        ),
        observation,
    )


def update(target_df: DataFrame, updates_df: DataFrame, keys: Keys) -> DataFrame:
    """Update matching rows with the columns in ``updates_df``, including nulls. Unmatched keys are ignored."""
    keys = key_list(keys)
    value_columns = [name for name in updates_df.columns if name not in keys]
    unknown_columns = [name for name in value_columns if name not in target_df.columns]
    if unknown_columns:
        raise ValueError(f"the target has no columns {unknown_columns}")
    joined_df = target_df.join(
        updates_df.select(*keys, struct(*value_columns).alias("_new")), keys, "left"
    )
    return joined_df.select(*_updated_columns(target_df, value_columns))


def _updated_columns(
    target_df: DataFrame, value_columns: list[str]
) -> list[Column | str]:
    """Return the target's columns, taking ``value_columns`` from the ``_new`` struct where it is not null."""
    new_values = col("_new")
    return [
        (
            when(new_values.isNotNull(), new_values[name])
            .otherwise(col(name))
            .alias(name)
            if name in value_columns
            else name
        )
        for name in target_df.columns
    ]
