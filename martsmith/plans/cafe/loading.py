"""Parse the raw exports into typed tables, deduplicated by id.

Empty strings become null, and values are not trimmed or case-folded. Timestamps and numbers are parsed strictly.
Orders with an unparseable timestamp or amount are quarantined; an unparseable price or coupon becomes null.
"""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    col,
    concat,
    concat_ws,
    format_string,
    lit,
    regexp_count,
    size,
    when,
)
from pyspark.sql.types import StructType

from martsmith.functions.labels import all_matching_labels
from martsmith.functions.text import empty_to_null, parse_iso_timestamp, parse_integer
from martsmith.operators.checks import any_null
from martsmith.operators.duplicates import keep_latest
from martsmith.operators.frames import explode_records, alias_columns, union_with_label
from martsmith.sources.cafe import (
    CUSTOMERS,
    ORDER_ITEMS,
    ORDERS,
    PRODUCTS,
    SCHEMAS,
    CafeTables,
    read_exports,
)
from martsmith.sources.delimited import Dialect, read_records
from martsmith.sources.tables import Store

log = logging.getLogger(__name__)

AMOUNT_COLUMNS = ("subtotal", "tax_paid", "order_total")
QUARANTINE = "cafe_orders_quarantine"
BROKEN_LINES = "cafe_broken_lines"


def type_customers(raw: DataFrame) -> DataFrame:
    """Convert all raw customer rows to the typed schema."""
    return raw.select(
        *alias_columns(
            customer_id=empty_to_null("id"), customer_name=empty_to_null("name")
        ),
        "gdpr_deleted",
        "batch_no",
    )


def parse_orders(raw: DataFrame) -> DataFrame:
    """Parse all raw order rows, setting unparseable fields to null. Amounts are in cents."""
    required = _required_fields()
    fields = {
        "order_id": empty_to_null("id"),
        "customer_id": empty_to_null("customer"),
        "ordered_at": required["ordered_at"],
        "store_id": empty_to_null("store_id"),
        **{name: required[name] for name in AMOUNT_COLUMNS},
        "coupon_discount": parse_integer(col("coupon_discount")),
    }
    # A Spark generator parses the fields once. With a plain projection, a pushed-down filter would parse them again.
    return raw.select(explode_records([fields]), "batch_no")


def type_order_items(raw: DataFrame) -> DataFrame:
    """Convert all raw order lines to the typed schema."""
    return raw.select(
        *alias_columns(
            order_item_id=empty_to_null("id"),
            order_id=empty_to_null("order_id"),
            sku=empty_to_null("sku"),
        ),
        "batch_no",
    )


def parse_products(raw: DataFrame) -> DataFrame:
    """Parse all raw product rows. Prices are in cents."""
    return raw.select(
        *alias_columns(
            sku=empty_to_null("sku"),
            product_name=empty_to_null("name"),
            product_type=empty_to_null("type"),
            price=parse_integer(col("price")),
            description=empty_to_null("description"),
        ),
    )


def has_required_fields() -> Column:
    """Return whether a parsed order's timestamp, amounts and batch number are all non-null."""
    return ~any_null(["ordered_at", *AMOUNT_COLUMNS, "batch_no"])


def readable_orders(raw: DataFrame) -> DataFrame:
    """Return the parsed orders that have all required fields. Exact duplicates and redelivered ids are kept."""
    return parse_orders(raw).filter(has_required_fields())


def find_malformed_orders(raw: DataFrame) -> DataFrame:
    """Return malformed orders in their raw form, with a ``reason`` listing the invalid fields.

    An unclosed quote causes the rest of the file to be read as one record. In that case the reason reports a
    malformed record and how many lines it spans, since those lines are valid rows that were not loaded.
    """
    invalid_fields = all_matching_labels(
        {name: parsed.isNull() for name, parsed in _required_fields().items()}
    )
    line_count = regexp_count(concat_ws("", *raw.columns), lit(r"\n(?!\z)")) + 1
    reason = when(
        col("batch_no").isNull() & (line_count > 1),
        format_string("malformed record that spans %d lines", line_count),
    ).otherwise(concat(lit("unreadable "), array_join(invalid_fields, ", ")))
    return raw.filter(size(invalid_fields) > 0).withColumn("reason", reason)


def load_table(name: str, raw: DataFrame) -> DataFrame:
    """Parse a raw table and keep the latest valid row per id. For products, only drop exact duplicates."""
    if name == PRODUCTS:
        return parse_products(raw).distinct()
    parse, key = {
        CUSTOMERS: (type_customers, "customer_id"),
        ORDERS: (readable_orders, "order_id"),
        ORDER_ITEMS: (type_order_items, "order_item_id"),
    }[name]
    return keep_latest(parse(raw), key, "batch_no")


def load(raw: CafeTables) -> CafeTables:
    """Parse and deduplicate each raw table."""
    return {name: load_table(name, df) for name, df in raw.items()}


def load_sources(spark: SparkSession, input_dir: str, output_dir: str) -> DataFrame:
    """Overwrite the four loaded tables and the order quarantine from CSV exports; return the loaded orders."""
    output = Store(spark, output_dir)
    overwrite_loaded_tables(read_exports(spark, input_dir), output)
    return output.read(ORDERS)


def load_escaped_sources(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    separator: str = ",",
    quote: str = '"',
    escape: str = "\\",
) -> DataFrame:
    """Overwrite the loaded tables from exports with one record per line; return every line as it was read.

    Malformed lines go to a separate quarantine table, and the rest are loaded like any other export.
    """
    output = Store(spark, output_dir)
    dialect = Dialect(separator, quote, escape)
    schemas = {name: StructType.fromDDL(ddl) for name, ddl in SCHEMAS.items()}
    records = {
        name: read_records(spark, f"{input_dir}/{name}", schemas[name].names, dialect)
        for name in schemas
    }

    def build_raw_table(name: str) -> DataFrame:
        columns = (
            col("fields")[i].try_cast(field.dataType).alias(field.name)
            for i, field in enumerate(schemas[name])
        )
        return records[name].filter(col("fields").isNotNull()).select(*columns)

    lines = union_with_label("table_name", records)
    output.table(BROKEN_LINES).replace(
        lines.filter(col("reason").isNotNull()).drop("fields")
    )
    overwrite_loaded_tables({name: build_raw_table(name) for name in schemas}, output)
    return lines.drop("reason")


def overwrite_loaded_tables(raw: CafeTables, output: Store) -> None:
    """Overwrite the loaded tables and the order quarantine, logging a warning if any rows are quarantined."""
    commits = output.replace(
        {**load(raw), QUARANTINE: find_malformed_orders(raw[ORDERS])}
    )
    if quarantined_count := commits[QUARANTINE].rows_written:
        log.warning(
            "%d order records were set aside in %s", quarantined_count, QUARANTINE
        )


def _required_fields() -> dict[str, Column]:
    amounts = {name: parse_integer(col(name)) for name in AMOUNT_COLUMNS}
    return {
        "ordered_at": parse_iso_timestamp(col("ordered_at")),
        **amounts,
        "batch_no": col("batch_no"),
    }
