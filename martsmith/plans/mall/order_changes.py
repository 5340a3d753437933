"""Apply batches of updates and inserts to a persisted order table.

The table is partitioned by the quarter of the order date. Changes mostly affect recent orders, so a batch
rewrites only the affected partitions and leaves all other files in place.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    collect_set,
    format_string,
    lit,
    replace,
    trunc,
    when,
)

from martsmith.operators.frames import union_all
from martsmith.operators.joins import with_match_flag
from martsmith.operators.merge import update
from martsmith.plans.mall.facts import BY_ORDER
from martsmith.sources.scratch import materialize, releasing_scratch
from martsmith.sources.tables import Store, cluster_for_writing

ORDERS, REJECTED = "orders", "rejected_orders"
PENDING_PREFIX = "PENDING-"

_QUARTER = "order_quarter_start"


def create_order_table(output: Store, orders: DataFrame) -> None:
    """Write the initial order table, partitioned by quarter."""
    output_df = _with_quarter(orders).withColumn("action", lit("kept"))
    output.table(ORDERS, partition_by=_QUARTER).replace(
        cluster_for_writing(output_df, _QUARTER)
    )


def read_order_table(output: Store) -> DataFrame:
    """Read the orders, each with the last ``action`` applied to it: updated, inserted or kept."""
    return output.read(ORDERS).drop(_QUARTER)


@releasing_scratch()
def apply_order_changes(
    output: Store, updates: DataFrame, inserts: DataFrame, customers: DataFrame
) -> None:
    """Apply a batch in a single commit, and replace all pending order numbers with generated ones.

    ``updates`` contains ``order_id`` and only the columns to set. ``inserts`` contains full rows; those with no match
    in ``customers`` are written to the rejected table. Inserts are upserted on ``order_id``, so applying a batch
    is idempotent.
    """
    table = output.table(ORDERS)
    flagged_inserts = materialize(
        with_match_flag(inserts, customers, "customer_id", "is_known", BY_ORDER)
    )
    output.table(REJECTED).replace(
        flagged_inserts.filter(~col("is_known")).drop("is_known")
    )
    valid_inserts = (
        flagged_inserts.filter("is_known")
        .drop("is_known")
        .withColumn("action", lit("inserted"))
    )

    affected_quarters = _find_affected_quarters(
        table.read(), union_all([updates, valid_inserts]).select("order_id")
    )
    target_df = table.read(partitions=affected_quarters).drop(_QUARTER)
    updated_df = update(
        target_df, updates.withColumn("action", lit("updated")), "order_id"
    )
    merged_df = updated_df.join(valid_inserts, "order_id", "left_anti").unionByName(
        valid_inserts
    )
    output_df = _with_quarter(merged_df).withColumn(
        "order_number", assigned_order_number()
    )
    staged_write = table.stage(
        cluster_for_writing(output_df, _QUARTER), replacing=affected_quarters
    )
    table.commit(staged_write, "change batch")


def assigned_order_number() -> Column:
    """Return the order number, or ``ORD-<date>-<id>`` if pending. The ID is padded to six digits, never truncated."""
    date_str = replace(col("order_date").cast("string"), lit("-"))
    generated_number = format_string("ORD-%s-%06d", date_str, col("order_id"))
    return when(_has_pending_order_number(), generated_number).otherwise(
        col("order_number")
    )


def _find_affected_quarters(target_df: DataFrame, changed_ids: DataFrame) -> set[str]:
    """Return the quarter partitions with a changed order or a pending order number. Scans only two columns."""
    affected_orders = target_df.join(changed_ids, "order_id", "left_semi").unionByName(
        target_df.filter(_has_pending_order_number())
    )
    return set(
        affected_orders.agg(collect_set(col(_QUARTER).cast("string"))).first()[0]
    )


def _has_pending_order_number() -> Column:
    return col("order_number").startswith(PENDING_PREFIX)


def _with_quarter(orders: DataFrame) -> DataFrame:
    return orders.withColumn(_QUARTER, trunc("order_date", "quarter"))
