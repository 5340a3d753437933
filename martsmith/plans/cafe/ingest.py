"""Ingest the cafe exports into a CSV landing zone, adding load timestamps and shifting orders to the present.

The archived orders end in August 2019. Demo and staging environments need them to end yesterday, so that
freshness checks and reports on recent days have data. Timestamps are stored as epoch milliseconds,
which any query engine can read from CSV without an agreed format or time zone.
"""

from __future__ import annotations

from datetime import date, datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit, timestamp_millis, unix_millis

from martsmith.operators.suites import ChecksFailed
from martsmith.plans.cafe import loading
from martsmith.session import map_concurrently
from martsmith.sources.cafe import (
    CUSTOMERS,
    ORDER_ITEMS,
    ORDERS,
    PRODUCTS,
    CafeTables,
    read_archived_tables,
)
from martsmith.sources.formats import CSV
from martsmith.sources.tables import Store

# The day after the archive's last order; it is mapped to the run date.
ARCHIVE_END = date(2019, 9, 1)

LANDING_SCHEMAS = {
    CUSTOMERS: "customer_id string, customer_name string, gdpr_deleted boolean, batch_no int, loaded_at bigint",
    ORDERS: """
        order_id string, customer_id string, ordered_at bigint, store_id string, subtotal bigint, tax_paid bigint,
        order_total bigint, coupon_discount bigint, batch_no int, loaded_at bigint""",
    ORDER_ITEMS: "order_item_id string, order_id string, sku string, batch_no int, loaded_at bigint",
    PRODUCTS: """
        sku string, product_name string, product_type string, price bigint, description string, loaded_at bigint""",
}

_TIME_COLUMNS = ("ordered_at", "loaded_at")


def write_landing_tables(landing: Store, tables: CafeTables, run_at: datetime) -> None:
    """Overwrite each landing table, adding a ``loaded_at`` timestamp."""
    loaded_at = unix_millis(lit(run_at))
    timestamped_tables = {
        name: df.withColumn("loaded_at", loaded_at) for name, df in tables.items()
    }
    landing.replace(timestamped_tables, loaded_at=run_at.isoformat())


def read_landing_table(landing: Store, name: str) -> DataFrame:
    """Read a landing table as plain CSV with its declared schema, converting epoch milliseconds to timestamps."""
    df = CSV.reader(landing.spark, LANDING_SCHEMAS[name]).load(f"{landing.path}/{name}")
    return df.withColumns(
        {
            column: timestamp_millis(column)
            for column in _TIME_COLUMNS
            if column in df.columns
        }
    )


def ingest_shifted(
    spark: SparkSession, input_dir: str, output_dir: str, run_at: datetime
) -> DataFrame:
    """Parse the archive, shift orders by whole days and write the landing tables; return the orders as read back.

    Rows are not deduplicated. Malformed orders cannot be shifted and are written to a quarantine directory.
    """
    raw = read_archived_tables(spark, input_dir)
    landing = Store(spark, output_dir, CSV)
    offset_ms = (run_at.astimezone(timezone.utc).date() - ARCHIVE_END) // timedelta(
        milliseconds=1
    )
    parsed_tables = {
        CUSTOMERS: loading.type_customers(raw[CUSTOMERS]),
        ORDERS: loading.readable_orders(raw[ORDERS]).withColumn(
            "ordered_at", unix_millis("ordered_at") + offset_ms
        ),
        ORDER_ITEMS: loading.type_order_items(raw[ORDER_ITEMS]),
        PRODUCTS: loading.parse_products(raw[PRODUCTS]),
    }
    write_landing_tables(
        landing,
        {
            **parsed_tables,
            loading.QUARANTINE: loading.find_malformed_orders(raw[ORDERS]),
        },
        run_at,
    )
    map_concurrently(
        spark, lambda name: _verify_landing_table(landing, name), parsed_tables
    )
    return read_landing_table(landing, ORDERS)


def _verify_landing_table(landing: Store, name: str) -> None:
    """Reconcile the number of rows read back with the number written.

    A quoting error would split or merge rows, or shift ``loaded_at`` out of its column.
    """
    rows_written = landing.table(name).find().rows_written
    rows_read = read_landing_table(landing, name).agg(count("loaded_at")).first()[0]
    if rows_read != rows_written:
        raise ChecksFailed(
            f"{rows_written} rows of {name} were landed, but {rows_read} can be read back"
        )
