"""Raw cafe chain exports: unvalidated string fields, tagged with their batch number (``batch_no``).

The data is available either as an archive of Parquet tables or as one folder of CSV files per table.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, collect_set

from martsmith.session import map_concurrently
from martsmith.sources.formats import CSV, csv_format
from martsmith.sources.scratch import create_scratch_folder

CUSTOMERS = "cafe_customers"
ORDERS = "cafe_orders"
ORDER_ITEMS = "cafe_order_items"
PRODUCTS = "cafe_products"

SCHEMAS = {
    CUSTOMERS: "id string, name string, gdpr_deleted boolean, batch_no int",
    ORDERS: """
        id string, customer string, ordered_at string, store_id string, subtotal string, tax_paid string,
        order_total string, coupon_discount string, batch_no int""",
    ORDER_ITEMS: "id string, order_id string, sku string, batch_no int",
    PRODUCTS: "sku string, name string, type string, price string, description string",
}
TABLES = tuple(SCHEMAS)

# Read orders in permissive mode so malformed records are partially parsed and quarantined without failing ingestion.
ORDER_FILES = csv_format(strict=False)

_DELIVERY_PARTITION = "delivery"

CafeTables = Mapping[str, DataFrame]


def read_archived_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one raw table from the Parquet archive."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{folder}/{name}.parquet")


def read_archived_tables(
    spark: SparkSession, folder: str, names: Iterable[str] = TABLES
) -> CafeTables:
    """Read raw tables from the Parquet archive, keyed by table name."""
    return {name: read_archived_table(spark, folder, name) for name in names}


def read_exports(
    spark: SparkSession, folder: str, names: Iterable[str] = TABLES
) -> CafeTables:
    """Read raw tables from their CSV folders.

    If the files are partitioned into ``delivery=N`` subfolders, filtering on ``batch_no`` prunes partitions.
    """

    def read_table(name: str) -> DataFrame:
        df = (
            (ORDER_FILES if name == ORDERS else CSV)
            .reader(spark, SCHEMAS[name])
            .load(f"{folder}/{name}")
        )
        return (
            df.withColumn("batch_no", col(_DELIVERY_PARTITION)).drop(
                _DELIVERY_PARTITION
            )
            if _DELIVERY_PARTITION in df.columns
            else df
        )

    return {name: read_table(name) for name in names}


def write_exports(spark: SparkSession, raw_tables: CafeTables, folder: str) -> None:
    """Write raw tables to new CSV folders, partitioning all but the products table by batch number."""

    def write_table(name: str) -> None:
        if name == PRODUCTS:
            writer = CSV.writer(raw_tables[name])
        else:
            writer = CSV.writer(
                raw_tables[name].withColumn(_DELIVERY_PARTITION, col("batch_no"))
            ).partitionBy(_DELIVERY_PARTITION)
        writer.save(f"{folder}/{name}")

    map_concurrently(spark, write_table, raw_tables)


def export_archive(
    spark: SparkSession, archive_dir: str, names: Iterable[str] = TABLES
) -> str:
    """Export archived tables to a scratch folder for jobs that read CSV, and return its path."""
    folder = create_scratch_folder(spark, "cafe-exports")
    write_exports(spark, read_archived_tables(spark, archive_dir, names), folder)
    return folder


def list_batch_numbers(raw_df: DataFrame) -> list[int]:
    """Return the distinct batch numbers in ascending order. There is one per job run, so they are safe to collect."""
    return sorted(raw_df.agg(collect_set("batch_no")).first()[0])


def filter_up_to_batch(raw_tables: CafeTables, batch_no: int) -> CafeTables:
    """Keep rows up to and including ``batch_no``. The products table has no batch number and is not filtered."""
    in_batch_range = col("batch_no") <= batch_no
    return {
        name: df if name == PRODUCTS else df.filter(in_batch_range)
        for name, df in raw_tables.items()
    }
