"""Inventory history and reorder recommendations."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, least, when

from martsmith.functions.labels import first_matching_label
from martsmith.operators.frames import alias_columns
from martsmith.operators.history import ValueHistory, get_extract_times
from martsmith.sources.mall import Mall
from martsmith.sources.tables import Store

STOCK = "mall_stock_history"
STOCK_HISTORY = ValueHistory(
    key="product_id", tracked=("stock_quantity", "quantity_reserved")
)


def snapshot_stock(
    mall: Mall, warehouse: Store, extracted_at: datetime | None = None
) -> None:
    """Update the stock history table from the given product extract, or from all unprocessed extracts by default."""
    products = mall.all_rows("mall_products")
    STOCK_HISTORY.record(
        warehouse.table(STOCK), products, get_extract_times(products, only=extracted_at)
    )


def inventory_status(products: DataFrame, reorder_levels: DataFrame) -> DataFrame:
    """Compare each raw product's available stock to its reorder level. Negative quantities get no recommendation."""
    stock = col("stock_quantity")
    reserved = col("quantity_reserved")
    reorder_level = col("reorder_level")
    available = stock.cast("bigint") - reserved
    status = first_matching_label(
        {
            "invalid": least(
                stock, reserved, reorder_level, col("reorder_quantity"), available
            )
            < 0,
            "no_level": reorder_level.isNull(),
            "reorder": available <= reorder_level,
        },
        "sufficient",
    )

    def recommend_quantity(quantity: Column) -> Column:
        return when(status == "reorder", quantity).when(status == "sufficient", 0)

    return products.join(reorder_levels, "product_id", "left").select(
        "product_id",
        "product_name",
        "sku",
        "supplier_id",
        *alias_columns(product_status="status"),
        stock,
        reserved,
        *alias_columns(available_quantity=available),
        reorder_level,
        "reorder_quantity",
        *alias_columns(
            stock_status=status,
            shortfall=recommend_quantity(reorder_level - available),
            quantity_to_order=recommend_quantity(col("reorder_quantity")),
        ),
    )
