"""Detect schema drift in source tables before it breaks downstream jobs. Only file footers are read."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame

from martsmith.operators.frames import create_literal_df
from martsmith.operators.schemas import get_column_types, diff_schemas
from martsmith.session import map_concurrently
from martsmith.sources.mall import SCHEMAS, Mall
from martsmith.sources.tables import Store

MONITORED_TABLES = (
    "mall_customers",
    "mall_products",
    "mall_orders",
    "mall_order_items",
    "mall_payments",
)

_SNAPSHOT_TABLE = "source_schemas"
_SNAPSHOT_SCHEMA = "table_name string, column_types map<string,string>"
_DRIFT_SCHEMA = "table_name string, column_name string, change string, old_type string, new_type string"

Schemas = Mapping[str, dict[str, str]]


def declared_schemas(tables: Iterable[str] = MONITORED_TABLES) -> Schemas:
    """Return the baseline schemas that this library's models expect."""
    return {name: get_column_types(SCHEMAS[name]) for name in tables}


def detect_drift(
    mall: Mall,
    output: Store,
    baseline: Schemas | None = None,
    tables: Iterable[str] = MONITORED_TABLES,
) -> DataFrame:
    """Return one row per source column that was added, removed or changed type, and update the schema snapshot.

    Schemas are compared with ``baseline`` if given, otherwise with the previous run's snapshot. Tables
    with no expected schema report no drift.
    """
    spark = output.spark
    snapshot_table = output.table(_SNAPSHOT_TABLE)
    tables = list(tables)
    current_schemas = dict(
        zip(
            tables,
            map_concurrently(
                spark,
                lambda name: get_column_types(mall.delivered_schema(name)),
                tables,
            ),
        )
    )
    previous_schemas = (
        dict(snapshot_table.read().collect()) if snapshot_table.head() else {}
    )
    expected_schemas = previous_schemas if baseline is None else baseline
    drift_rows = [
        (name, *change)
        for name, types in current_schemas.items()
        for change in diff_schemas(expected_schemas.get(name, types), types)
    ]
    snapshot_table.replace(
        create_literal_df(
            spark, (previous_schemas | current_schemas).items(), _SNAPSHOT_SCHEMA
        ).coalesce(1)
    )
    return create_literal_df(spark, drift_rows, _DRIFT_SCHEMA)
