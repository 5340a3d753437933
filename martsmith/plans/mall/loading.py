"""Load the mall's source tables and enforce the constraints declared by its database."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from martsmith.errors import MartsmithError
from martsmith.operators.constraints import Constraints
from martsmith.operators.frames import create_literal_df
from martsmith.operators.schemas import get_column_types, diff_schemas
from martsmith.plans.mall.dimensions import with_category_paths
from martsmith.session import map_concurrently
from martsmith.sources.mall import SCHEMAS, Mall
from martsmith.sources.scratch import releasing_scratch
from martsmith.sources.tables import Store

CONSTRAINTS = {
    "mall_customers": Constraints(unique=["email"]),
    "mall_addresses": Constraints(),
    "mall_categories": Constraints(unique=["category_code"]),
    "mall_products": Constraints(
        {
            "price_not_negative": "unit_price >= 0",
            "reserved_within_stock": "quantity_reserved BETWEEN 0 AND stock_quantity",
        },
        unique=["product_code", "sku"],
    ),
    "mall_orders": Constraints(
        {"amounts_not_negative": "least(subtotal, tax_amount, shipping_fee) >= 0"},
        unique=["order_number"],
        generated={"total_amount": "subtotal + tax_amount + shipping_fee"},
    ),
    "mall_order_items": Constraints(
        {"quantity_positive": "quantity > 0", "price_not_negative": "unit_price >= 0"},
        generated={"line_total": "quantity * unit_price"},
    ),
    "mall_payments": Constraints({"amount_not_negative": "payment_amount >= 0"}),
    "mall_shipments": Constraints(
        {
            "shipped_before_delivery": "shipped_date <= least(estimated_delivery_date, actual_delivery_date)"
        }
    ),
}


class SchemaMismatch(MartsmithError):
    """Raised when a source's columns or types don't match its declared schema."""


@releasing_scratch()
def load_sources(spark: SparkSession, input_dir: str, output_dir: str) -> DataFrame:
    """Overwrite each target table, write its rejected rows to ``<table>_quarantine``, and return the row counts.

    All schemas are validated first, so schema drift fails the load before any table is written.
    """
    mall = Mall(spark, input_dir)
    output = Store(spark, output_dir)
    map_concurrently(
        spark, lambda table_name: _verify_schema(mall, table_name), CONSTRAINTS
    )

    def load_table(table_name: str) -> tuple[str, int, int, int]:
        source_df = (
            with_category_paths(mall.categories)
            if table_name == "mall_categories"
            else mall.current(table_name)
        )
        valid_df, quarantined_df = CONSTRAINTS[table_name].screen(source_df)
        commits = output.replace(
            {table_name: valid_df, f"{table_name}_quarantine": quarantined_df}
        )
        loaded_count, quarantined_count = (
            commit.rows_written for commit in commits.values()
        )
        return (
            table_name,
            mall.current(table_name).count(),
            loaded_count,
            quarantined_count,
        )

    report_schema = "table_name string, rows_read bigint, rows_loaded bigint, rows_quarantined bigint"
    return create_literal_df(
        spark, map_concurrently(spark, load_table, CONSTRAINTS), report_schema
    )


def _verify_schema(mall: Mall, table_name: str) -> None:
    changes = diff_schemas(
        get_column_types(SCHEMAS[table_name]),
        get_column_types(mall.delivered_schema(table_name)),
    )
    if changes:
        raise SchemaMismatch(
            f"{table_name} differs from its declared schema: {'; '.join(map(str, changes))}"
        )
