"""Per-customer order summary, upserted on ``customer_id`` after each customer batch."""

from __future__ import annotations

import logging
from datetime import datetime
from operator import itemgetter

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit

from martsmith.operators.frames import (
    create_literal_df,
    alias_columns,
    union_all,
    fill_nulls_with_zero,
)
from martsmith.operators.merge import merge
from martsmith.operators.schemas import ModelContract
from martsmith.plans.cafe.loading import type_customers
from martsmith.sources.tables import Commit, Table

log = logging.getLogger(__name__)

GDPR_FLAG_COLUMN = "gdpr_deleted"

_SUMMARY_SCHEMA = """
    customer_id string, customer_name string, gdpr_deleted boolean, order_count bigint, total_amount bigint,
    first_order_at timestamp, last_order_at timestamp"""
_HISTORY_SCHEMA = """
    version int, committed_at timestamp, snapshot_id string, operation string, record_count bigint,
    inserted bigint, changed bigint, deleted bigint"""
_FLAG_COUNTS_SCHEMA = (
    "version int, batch_no int, flagged bigint, unflagged bigint, never_asked bigint"
)


def merge_customer_batch(
    summary: Table,
    raw_customers: DataFrame,
    orders: DataFrame,
    batch_no: int,
    delete_flagged: bool = False,
    committed_at: datetime | None = None,
) -> Commit | None:
    """Upsert a batch of customers, with their ``orders`` totals up to that batch, in a single commit.

    Customers absent from the batch are left unchanged. The first batch predates the GDPR flag, so the table is
    created without that column and the next merge adds it. With ``delete_flagged``, flagged customers are
    deleted; they remain in earlier table versions until those files are expired. Batches that have already
    been merged are skipped.
    """
    head = summary.head()
    if head and batch_no <= head.notes["batch_no"]:
        return None
    source = _build_batch_summary(raw_customers, orders, batch_no)
    if head:
        delete_condition = col(GDPR_FLAG_COLUMN) if delete_flagged else None
        merged = merge(
            summary.read(head),
            source,
            "customer_id",
            delete_condition,
            ignore_changes_in=[GDPR_FLAG_COLUMN],
        )
    else:
        merged = merge(None, source.drop(GDPR_FLAG_COLUMN), "customer_id")

    flag = col(GDPR_FLAG_COLUMN) if head else lit(None).cast("boolean")
    observation = Observation()
    counts = alias_columns(
        flagged=count_if(flag),
        unflagged=count_if(~flag),
        never_asked=count_if(flag.isNull()),
    )
    staged = ModelContract("customer_id").stage(
        summary, merged.rows.observe(observation, *counts)
    )
    log.info(
        "rows by flag were %s and are now %s",
        head and head.notes["flags"],
        observation.get,
    )
    operation = "merge" if head else "create"
    return summary.commit(
        staged,
        operation,
        committed_at,
        batch_no=batch_no,
        flags=observation.get,
        **merged.counts(),
    )


def read_summary(summary: Table) -> DataFrame:
    """Read the summary with its full schema. It is empty before the first run; the GDPR flag is null until added."""
    empty_df = create_literal_df(summary.spark, [], _SUMMARY_SCHEMA)
    return union_all([empty_df, summary.read()]) if summary.head() else empty_df


def commit_history(summary: Table) -> DataFrame:
    """Return inserted, changed and deleted row counts per table version, using only commit metadata."""
    rows = [
        (
            commit.version,
            commit.committed_at,
            commit.snapshot_id,
            commit.operation,
            commit.rows_written,
        )
        + tuple(commit.notes[metric] for metric in ("inserted", "changed", "deleted"))
        for commit in summary.commits()
    ]
    return create_literal_df(summary.spark, rows, _HISTORY_SCHEMA)


def count_flags_by_version(summary: Table) -> DataFrame:
    """Return the number of rows with a true, false and null GDPR flag in each table version."""
    get_counts = itemgetter("flagged", "unflagged", "never_asked")
    rows = [
        (commit.version, commit.notes["batch_no"], *get_counts(commit.notes["flags"]))
        for commit in summary.commits()
    ]
    return create_literal_df(summary.spark, rows, _FLAG_COUNTS_SCHEMA)


def summarize_version(summary: Table, commit: Commit) -> DataFrame:
    """Return a single row of totals for the table as of ``commit``."""
    return summary.read(commit).agg(
        *alias_columns(
            version=lit(commit.version),
            customer_count=count("*"),
            order_count=coalesce(F.sum("order_count"), lit(0)),
            total_amount=coalesce(F.sum("total_amount"), lit(0)),
            last_order_at=F.max("last_order_at"),
        )
    )


def _build_batch_summary(
    raw_customers: DataFrame, orders: DataFrame, batch_no: int
) -> DataFrame:
    customers = type_customers(
        raw_customers.filter(col("batch_no") == batch_no)
    ).dropDuplicates(["customer_id"])
    totals = (
        orders.filter(col("batch_no") <= batch_no)
        .groupBy("customer_id")
        .agg(
            count("*").alias("order_count"),
            F.sum("order_total").alias("total_amount"),
            F.min("ordered_at").alias("first_order_at"),
            F.max("ordered_at").alias("last_order_at"),
        )
    )
    joined = (
        customers.drop("batch_no")
        .fillna({GDPR_FLAG_COLUMN: False})
        .join(totals, "customer_id", "left")
    )
    return fill_nulls_with_zero(joined, "order_count", "total_amount")
