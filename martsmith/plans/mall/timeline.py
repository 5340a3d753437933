"""Customer and product timelines: each SCD Type 2 version, its changed columns, and the orders in its validity period."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, lit
from pyspark.sql.types import StructType

from martsmith.errors import MartsmithError
from martsmith.operators.frames import (
    alias_columns,
    with_missing_columns,
    fill_nulls_with_zero,
)
from martsmith.operators.history import is_current_version, read_history
from martsmith.plans.mall import warehouse
from martsmith.plans.mall.dimensions import CUSTOMER_HISTORY, PRODUCT_HISTORY
from martsmith.sources.tables import Store

# Maps each entity to its history definition, its history table, and the fact table that references its versions.
ENTITIES = {
    "customer": (CUSTOMER_HISTORY, warehouse.CUSTOMERS, warehouse.ORDERS),
    "product": (PRODUCT_HISTORY, warehouse.PRODUCTS, warehouse.LINES),
}


def version_timeline(entity: str, versions: DataFrame, fact: DataFrame) -> DataFrame:
    """Return one row per ``customer`` or ``product`` version, using the same schema for both entities."""
    history = ENTITIES[entity][0]
    order_stats = fact.groupBy(
        history.key, col(f"{entity}_version").alias("version_no")
    ).agg(
        count_distinct("order_id").alias("order_count"),
        *alias_columns(
            first_order_date=F.min("order_date"), last_order_date=F.max("order_date")
        ),
    )
    entity_specific_schema = StructType.fromDDL(
        "email string, unit_price decimal(10,2)"
    )
    enriched_versions = with_missing_columns(
        history.with_changes(versions), entity_specific_schema
    )
    joined = enriched_versions.join(order_stats, [history.key, "version_no"], "left")
    return fill_nulls_with_zero(joined, "order_count").select(
        *alias_columns(entity=lit(entity), entity_id=history.key),
        "version_no",
        *alias_columns(name=f"{entity}_name", status=f"{entity}_status"),
        *entity_specific_schema.names,
        "valid_from",
        "valid_to",
        is_current_version().alias("is_current"),
        "changed_columns",
        *order_stats.columns[2:],
    )


def look_up_timeline(
    spark: SparkSession, warehouse_dir: str, entity: str, entity_id: int
) -> DataFrame:
    """Read one customer's or product's versions from the warehouse, oldest first. An unknown ID returns no rows."""
    if entity not in ENTITIES:
        raise MartsmithError(
            f"there is no entity {entity!r}; choose one of {list(ENTITIES)}"
        )
    (history, history_table, fact_table), store = ENTITIES[entity], Store(
        spark, warehouse_dir
    )
    entity_versions = history.timeline(
        read_history(store.table(history_table)), entity_id
    )
    entity_facts = store.read(fact_table).filter(col(history.key) == entity_id)
    return version_timeline(entity, entity_versions, entity_facts).orderBy("version_no")
