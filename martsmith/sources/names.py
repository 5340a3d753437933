"""Catalog registration, so other jobs and tools can reference tables by name instead of by path."""

from __future__ import annotations

from martsmith.errors import MartsmithError
from martsmith.sources.files import Folder
from martsmith.sources.tables import Table


def register_external_table(table: Table, database: str) -> str:
    """Create or refresh the external Parquet table ``<database>.<table>`` and return its qualified name.

    Call after each commit. Raise ``MartsmithError`` if the name is registered with a different location or schema.
    """
    spark = table.spark
    head = table.find()
    name = f"`{database}`.`{table.name}`"
    location = Folder(spark, table.path).address()
    spark.sql(
        f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION {{folder}}",
        folder=location.rpartition("/")[0],
    )
    if not spark.catalog.tableExists(name):
        columns_ddl = ", ".join(
            f"`{column.name}` {column.dataType.simpleString()}"
            for column in head.schema
        )
        partition_clause = (
            f"PARTITIONED BY (`{head.partition_by}`)" if head.partition_by else ""
        )
        spark.sql(
            f"CREATE TABLE {name} ({columns_ddl}) USING parquet {partition_clause} LOCATION {{folder}}",
            folder=location,
        )

    metadata = dict(
        spark.sql(f"DESCRIBE TABLE EXTENDED {name}")
        .select("col_name", "data_type")
        .collect()
    )
    location_matches = (
        Folder(spark, metadata.get("Location", "/")).address() == location
    )
    if not location_matches or dict(spark.table(name).dtypes) != dict(
        table.read(partitions=[]).dtypes
    ):
        raise MartsmithError(
            f"the name {name} stands for another folder or other columns"
        )
    if head.partition_by:
        spark.sql(f"REPAIR TABLE {name} SYNC PARTITIONS")
    spark.catalog.refreshTable(name)
    return name
