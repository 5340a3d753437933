"""The star schema for the metrics layer. Dimensions hold only the current state, with no history (SCD Type 1)."""

from __future__ import annotations

from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from martsmith.operators.frames import create_literal_df, alias_columns
from martsmith.plans.mall import facts, staging
from martsmith.plans.mall.dates import build_date_dimension
from martsmith.plans.mall.dimensions import (
    with_category,
    with_default_address,
    with_category_paths,
)
from martsmith.plans.mall.staging import filter_valid
from martsmith.plans.metrics.declarations import (
    CUSTOMERS,
    MODELS,
    ORDER_ITEMS,
    ORDERS,
    PRODUCTS,
    create_metrics_layer,
)
from martsmith.session import map_concurrently
from martsmith.sources.mall import Mall
from martsmith.sources.scratch import releasing_scratch
from martsmith.sources.tables import Store

CALENDAR = "metric_dates"
VALIDATION = "metric_validation"


def build_customer_dimension(mall: Mall, as_of: date) -> DataFrame:
    """Return valid customers with their year-based tenure segment and default address.

    Invalid addresses are kept, since reports only use the prefecture and region.
    """
    customers = filter_valid(staging.stage_customers(mall.customers, as_of))
    customers_with_tenure = customers.withColumn(
        "customer_tenure_segment", col("tenure_by_years")
    )
    return with_default_address(
        customers_with_tenure, staging.stage_addresses(mall.addresses)
    )


def build_product_dimension(products: DataFrame, categories: DataFrame) -> DataFrame:
    """Return valid products with their category and supplier."""
    return filter_valid(
        with_category(staging.stage_products(products), categories)
    ).drop("extracted_at")


def build_line_fact(mall: Mall) -> DataFrame:
    """Return the booked order lines whose total equals quantity times unit price."""
    lines = facts.get_booked_lines(
        mall.order_items, facts.get_booked_orders(mall.orders)
    )
    return lines.filter("has_exact_total").drop("has_exact_total")


def create_star_reader(
    mall: Mall, as_of: date, category_paths: bool = False
) -> Callable[[str], DataFrame]:
    """Return a function that builds the named star schema table from the sources on demand.

    Category paths are omitted by default because no metric uses them.
    """
    models = {
        CUSTOMERS.table: lambda: build_customer_dimension(mall, as_of),
        PRODUCTS.table: lambda: build_product_dimension(
            mall.products,
            with_category_paths(mall.categories) if category_paths else mall.categories,
        ),
        ORDERS.table: lambda: facts.get_booked_orders(mall.orders),
        ORDER_ITEMS.table: lambda: build_line_fact(mall),
        CALENDAR: lambda: build_date_dimension(mall.spark),
    }
    return lambda name: models[name]()


@releasing_scratch()
def build_star(
    spark: SparkSession, input_dir: str, output_dir: str, as_of: date
) -> DataFrame:
    """Write the star schema and its semantic model validation results; return one row of counts per table.

    ``unresolved_rows`` counts orders with no matching customer and lines with no matching product. These rows
    stay in the fact tables so that totals are complete, and are grouped under a null dimension value.
    """
    output = Store(spark, output_dir)
    build_table = create_star_reader(Mall(spark, input_dir), as_of, category_paths=True)

    def write_table(name: str) -> tuple[str, int]:
        if name in (ORDERS.table, ORDER_ITEMS.table):
            return (
                name,
                output.table(name, facts.ORDER_MONTH)
                .replace(facts.partition_by_order_month(build_table(name)))
                .rows_written,
            )
        return name, output.table(name).replace(build_table(name)).rows_written

    row_counts = map_concurrently(
        spark, write_table, [*(model.table for model in MODELS), CALENDAR]
    )
    output.table(VALIDATION).replace(create_metrics_layer(output.read).validate())

    table = col("table_name")
    entity = col("entity")
    is_dimension_fk_check = ((table == ORDERS.table) & (entity == CUSTOMERS.entity)) | (
        (table == ORDER_ITEMS.table) & (entity == PRODUCTS.entity)
    )
    check_filters = {
        "repeated_keys": col("role") == "primary",
        "unresolved_rows": is_dimension_fk_check,
    }
    aggregations = {
        name: F.sum(when(condition, col("failures")).otherwise(0))
        for name, condition in check_filters.items()
    }
    failure_counts = (
        output.read(VALIDATION)
        .groupBy("table_name")
        .agg(*alias_columns(**aggregations))
    )
    return create_literal_df(
        spark, row_counts, "table_name string, row_count bigint"
    ).join(failure_counts, "table_name")
