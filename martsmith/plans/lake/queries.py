"""Queries that replay the lake jobs over the batches in a Parquet archive of the cafe exports.

Tables are written to scratch storage, and all results are read back from them.
"""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField

from martsmith.functions.times import HOUR
from martsmith.operators.frames import (
    create_literal_df,
    union_all,
    with_missing_columns,
)
from martsmith.operators.incremental import DailyPartitionedTable
from martsmith.plans.lake import customers, orders, rfm
from martsmith.sources import cafe
from martsmith.sources.scratch import materialize, create_scratch_store

# First batch whose exports include coupons.
FIRST_COUPON_BATCH = 3

# Replayed merges are timestamped an hour apart from this time, so time travel reads are deterministic.
REPLAY_START = datetime(2019, 9, 1, tzinfo=timezone.utc)

REPORTING_RANGES = {
    "all": (None, None),
    "month": (
        datetime(2019, 1, 1, tzinfo=timezone.utc),
        datetime(2019, 2, 1, tzinfo=timezone.utc),
    ),
    "day": (
        datetime(2019, 1, 15, tzinfo=timezone.utc),
        datetime(2019, 1, 16, tzinfo=timezone.utc),
    ),
}

_READ_REPORT_SCHEMA = """
    read_by string, version int, customer_count bigint, order_count bigint, total_amount bigint,
    last_order_at timestamp"""


def late_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many order rows the high-water mark filter accepted or dropped in each batch."""
    return orders.delivery_accounting(
        cafe.read_archived_table(spark, data_dir, cafe.ORDERS)
    )
