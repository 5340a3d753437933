"""Upsert a batch of changes into the mall's related source tables.

Parent tables are processed before their children, each in a single commit, so a new row is rejected if its parent
was rejected. Batches are idempotent: an interrupted or completed batch can safely be reapplied.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, size, struct, when

from martsmith.functions.labels import all_matching_labels, first_matching_label
from martsmith.operators.differences import changed_columns
from martsmith.operators.frames import alias_columns, union_with_label
from martsmith.operators.joins import Salting, with_match_flag
from martsmith.session import map_concurrently
from martsmith.sources.scratch import materialize
from martsmith.sources.tables import Store

# Each table maps to the parent tables that its new rows must reference. A table's primary key is its first column,
# and foreign keys to it use the same name. Tables within a stage do not depend on each other.
LOAD_STAGES = [
    {"mall_customers": [], "mall_products": []},
    {"mall_addresses": ["mall_customers"], "mall_orders": ["mall_customers"]},
    {
        "mall_order_items": ["mall_orders", "mall_products"],
        "mall_payments": ["mall_orders"],
        "mall_shipments": ["mall_orders"],
    },
]
PARENT_TABLES = {
    name: parents for stage in LOAD_STAGES for name, parents in stage.items()
}
KEPT = "kept"
UPDATED = "updated"
INSERTED = "inserted"
REJECTED = "rejected"

_AUDIT_COLUMNS = ("extracted_at", "updated_at")


def apply_source_changes(
    store: Store, get_changes: Callable[[str], DataFrame], batch_time: datetime
) -> DataFrame:
    """Upsert the rows from ``get_changes`` into each table, and return the ``action`` for each stored or rejected row.

    Changed rows take the incoming values, with ``updated_at`` set to ``batch_time``. Rows are never deleted.
    Rejected rows overwrite ``<table>_rejected``, where ``missing_parents`` lists the parent tables with no match.
    """
    reports = {}
    for stage in LOAD_STAGES:
        reports |= zip(
            stage,
            map_concurrently(
                store.spark,
                lambda name: _apply_table_changes(
                    store, name, get_changes(name), batch_time
                ),
                stage,
            ),
        )
    return union_with_label("table_name", reports)


def _apply_table_changes(
    store: Store, table_name: str, changes: DataFrame, batch_time: datetime
) -> DataFrame:
    target_df = store.read(table_name)
    primary_key = target_df.columns[0]
    old = col("old")
    new = col("new")
    compare_columns = [
        column for column in target_df.columns if column not in _AUDIT_COLUMNS
    ]

    flagged_df = changes
    salting = Salting(primary_key, origin=changes)
    for parent in PARENT_TABLES[table_name]:
        parent_df = store.read(parent)
        flagged_df = with_match_flag(
            flagged_df, parent_df, parent_df.columns[0], f"in_{parent}", salting
        )
    missing_parents = all_matching_labels(
        {parent: ~col(f"in_{parent}") for parent in PARENT_TABLES[table_name]}
    )
    source_df = flagged_df.select(
        primary_key,
        *alias_columns(new=struct(*target_df.columns), missing_parents=missing_parents),
    )
    joined_df = target_df.select(primary_key, struct("*").alias("old")).join(
        source_df, primary_key, "full"
    )
    joined_df = joined_df.withColumn(
        "changed_columns",
        changed_columns(coalesce(old, new), coalesce(new, old), compare_columns),
    )

    has_changes = size("changed_columns") > 0
    is_orphan = old.isNull() & (size("missing_parents") > 0)
    audit_values = {"extracted_at": old["extracted_at"], "updated_at": lit(batch_time)}
    updated_row = struct(
        *(
            audit_values.get(column, new[column]).alias(column)
            for column in target_df.columns
        )
    )
    action = first_matching_label(
        {UPDATED: has_changes, REJECTED: is_orphan, INSERTED: old.isNull()}, KEPT
    )
    merged_row = when(has_changes, updated_row).otherwise(coalesce(old, new))
    merged_df = materialize(
        joined_df.select(
            *alias_columns(row=merged_row, action=action),
            "changed_columns",
            "missing_parents",
        )
    )

    is_accepted = col("action") != REJECTED
    output_tables = {
        f"{table_name}_rejected": merged_df.filter(~is_accepted).select(
            "row.*", "missing_parents"
        )
    }
    if not merged_df.filter(col("action").isin(UPDATED, INSERTED)).isEmpty():
        output_tables[table_name] = merged_df.filter(is_accepted).select("row.*")
    store.replace(output_tables)
    updated_at = (
        when(is_accepted, col("row.updated_at"))
        if "updated_at" in target_df.columns
        else lit(None)
    )
    return merged_df.select(
        *alias_columns(row_id=f"row.{primary_key}"),
        "action",
        "changed_columns",
        *alias_columns(updated_at=updated_at.cast("timestamp")),
    )
