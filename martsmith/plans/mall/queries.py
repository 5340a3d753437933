"""Entry points for running the mall's models and jobs on a directory of source tables.

Queries that run a job write its output to scratch storage and return the result.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from martsmith.operators.frames import fill_nulls_with_zero
from martsmith.operators.history import read_history
from martsmith.plans.clock import DEFAULT_AS_OF
from martsmith.plans.mall import (
    dimensions,
    facts,
    inventory,
    marketing,
    operations,
    sales,
    staging,
    summaries,
    timeline,
    warehouse,
)
from martsmith.plans.mall.dates import build_date_dimension
from martsmith.plans.mall.loading import load_sources
from martsmith.plans.mall.staging import filter_valid
from martsmith.sources.mall import Mall
from martsmith.sources.scratch import (
    materialize,
    create_scratch_folder,
    create_scratch_store,
)


def source_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all source tables, enforcing their constraints, and return row counts per table."""
    return load_sources(spark, data_dir, create_scratch_folder(spark, "mall-load"))


def stage_customers(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Return cleaned current customers with tenure, age and a validity flag."""
    return staging.stage_customers(Mall(spark, data_dir).customers, as_of).drop(
        "extracted_at"
    )


def stage_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return current addresses with a single-line address, region and validity flags."""
    return staging.stage_addresses(Mall(spark, data_dir).addresses).drop("extracted_at")


def stage_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return categories with a validity flag and the number of current products directly assigned to each."""
    mall = Mall(spark, data_dir)
    product_counts = mall.products.groupBy("category_id").agg(
        count("*").alias("product_count")
    )
    staged_categories = staging.stage_categories(mall.categories)
    return fill_nulls_with_zero(
        staged_categories.join(product_counts, "category_id", "left"), "product_count"
    )


def stage_suppliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the suppliers of current products, with product counts and a validity flag."""
    return staging.stage_suppliers(Mall(spark, data_dir).products)


def stage_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cleaned current products with margin, price tier, category and supplier."""
    mall = Mall(spark, data_dir)
    staged_products = staging.stage_products(mall.products)
    return dimensions.with_category(
        staged_products, dimensions.with_category_paths(mall.categories)
    ).drop("extracted_at")


def stage_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all orders with date parts, size segment and the totals of their valid lines."""
    mall = Mall(spark, data_dir)
    return facts.with_line_totals(staging.stage_orders(mall.orders), mall.order_items)


def stage_order_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all order lines with their validity flags."""
    return staging.stage_order_items(Mall(spark, data_dir).order_items)


def stage_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all payments with status flags, cash or non-cash category and a validity flag."""
    return staging.stage_payments(Mall(spark, data_dir).payments)


def stage_shipments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all shipments with lead time, delay and a validity flag."""
    return staging.stage_shipments(Mall(spark, data_dir).shipments)


def payment_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate valid payments by order."""
    return facts.payment_rollup(Mall(spark, data_dir).payments)


def shipment_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate valid shipments by order."""
    return facts.shipment_rollup(Mall(spark, data_dir).shipments)


def category_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the category table with its paths populated, and return each category's position in the hierarchy."""
    table = create_scratch_store(spark, "categories").table("mall_categories")
    table.replace(dimensions.with_category_paths(Mall(spark, data_dir).categories))
    return table.read().select(
        "category_id",
        "parent_category_id",
        "category_code",
        "category_path",
        "depth",
        "root_id",
    )


def calendar_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the date dimension with the order count for each day."""
    orders = Mall(spark, data_dir).orders
    daily_counts = orders.groupBy(col("order_date").alias("date_key")).agg(
        count("*").alias("order_count")
    )
    return fill_nulls_with_zero(
        build_date_dimension(spark).join(daily_counts, "date_key", "left"),
        "order_count",
    )


def customer_default_address(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Return valid current customers, each with one valid default address if available."""
    mall = Mall(spark, data_dir)
    customers = filter_valid(staging.stage_customers(mall.customers, as_of))
    return dimensions.with_default_address(
        customers, filter_valid(staging.stage_addresses(mall.addresses))
    )


def product_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate current products."""
    return dimensions.deduplicate_products(Mall(spark, data_dir).products).select(
        "product_id",
        "product_name",
        "category_id",
        "unit_price",
        "cost",
        "stock_quantity",
        "updated_at",
        "removed_count",
    )


def customer_history(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Apply the customer extracts to a history table in order, and return all versions."""
    output = create_scratch_store(spark, "customer-history")
    warehouse.snapshot_customers(Mall(spark, data_dir), output, as_of)
    return read_history(output.table(warehouse.CUSTOMERS))


def product_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the product extracts to a history table in order, and return all versions."""
    output = create_scratch_store(spark, "product-history")
    warehouse.snapshot_products(Mall(spark, data_dir), output)
    return read_history(output.table(warehouse.PRODUCTS))


def stock_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the product extracts' stock levels to a history table in order, and return all versions."""
    output = create_scratch_store(spark, "stock-history")
    inventory.snapshot_stock(Mall(spark, data_dir), output)
    return read_history(output.table(inventory.STOCK))


def inventory_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return current products with available stock and reorder recommendations."""
    mall = Mall(spark, data_dir)
    return inventory.inventory_status(mall.products, mall.reorder_levels)


def version_timeline(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Return each customer and product version with its changes and the orders placed in its validity period."""
    mall = Mall(spark, data_dir)
    booked_orders = facts.get_booked_orders(mall.orders)
    categories = dimensions.with_category_paths(mall.categories)
    customers = materialize(_build_customer_history(mall, as_of))
    products = materialize(
        dimensions.build_product_history(mall.all_rows("mall_products"), categories)
    )
    orders = facts.with_customer_version(booked_orders, customers, booked_orders)
    lines = facts.order_item_fact(booked_orders, mall.order_items, customers, products)
    return timeline.version_timeline("customer", customers, orders).unionByName(
        timeline.version_timeline("product", products, lines)
    )


def order_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the order fact table, with version numbers instead of surrogate keys."""
    mall = Mall(spark, data_dir)
    booked_orders = facts.get_booked_orders(mall.orders)
    fact_df = facts.order_fact(
        booked_orders,
        mall.order_items,
        mall.payments,
        mall.shipments,
        _build_customer_history(mall),
    )
    return fact_df.drop("customer_key")


def order_item_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the order line fact table, with version numbers instead of surrogate keys."""
    mall = Mall(spark, data_dir)
    booked_orders = facts.get_booked_orders(mall.orders)
    fact_df = facts.order_item_fact(
        booked_orders,
        mall.order_items,
        _build_customer_history(mall),
        _build_product_history(mall),
    )
    return fact_df.drop("customer_key", "product_key")


def sales_wide(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Return booked order lines with their order, customer, product and calendar attributes as of the order date."""
    mall = Mall(spark, data_dir)
    orders = facts.get_booked_orders(mall.orders)
    lines = filter_valid(staging.stage_order_items(mall.order_items))
    return sales.sales_wide(
        orders,
        lines,
        _build_customer_history(mall, as_of),
        _build_product_history(mall),
    )


def daily_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales for each day with orders, plus the change from the previous sales day and moving averages."""
    mall = Mall(spark, data_dir)
    return sales.daily_sales(*_get_orders_and_lines(mall))


def calendar_sales(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Return sales per calendar day, including days without orders, with daily changes and moving averages."""
    return sales.calendar_sales(
        facts.get_booked_orders(Mall(spark, data_dir).orders), as_of
    )


def product_performance(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Rank current products by sales, quantity and distinct customer count."""
    mall = Mall(spark, data_dir)
    _, lines = _get_orders_and_lines(mall)
    return sales.product_performance(
        lines, _build_product_history(mall), as_of, origin=mall.order_items
    )


def category_sales_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up sales for each category, including all its descendants."""
    mall = Mall(spark, data_dir)
    orders = facts.get_booked_orders(mall.orders)
    lines = filter_valid(staging.stage_order_items(mall.order_items))
    category_tree = dimensions.build_category_tree(mall.categories)
    return sales.category_sales_rollup(
        orders, lines, _build_product_history(mall), category_tree
    )


def customer_segments(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Score and segment current customers using fixed RFM thresholds."""
    mall = Mall(spark, data_dir)
    return marketing.customer_segments(
        *_get_orders_and_lines(mall), _build_customer_history(mall, as_of), as_of
    )


def customer_clusters(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Cluster current customers who have orders into six segments."""
    mall = Mall(spark, data_dir)
    customers = filter_valid(staging.stage_customers(mall.customers, as_of))
    output = create_scratch_store(spark, "customer-clusters")
    return marketing.cluster_customers(
        facts.get_booked_orders(mall.orders), customers, as_of, output
    )


def order_processing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order's fulfillment status, delivery speed and operational issue flag."""
    mall = Mall(spark, data_dir)
    orders = facts.with_fulfillment(
        facts.get_booked_orders(mall.orders), mall.payments, mall.shipments
    )
    return operations.order_processing(
        orders, _build_customer_history(mall), facts.BY_ORDER.as_in(mall.orders)
    )


def region_then_and_now(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate orders by the customer's region at order time and their current region."""
    mall = Mall(spark, data_dir)
    return operations.region_then_and_now(
        facts.get_booked_orders(mall.orders), _build_customer_history(mall)
    )


def customer_lifetime_value(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Return current customers with their order totals and lifetime value."""
    mall = Mall(spark, data_dir)
    return summaries.customer_lifetime_value(
        mall.customers, mall.orders, mall.payments, as_of
    )


def product_profit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return current products with quantity sold, revenue and profit."""
    mall = Mall(spark, data_dir)
    return summaries.product_profit(
        mall.products, mall.categories, mall.orders, mall.order_items
    )


def order_payment_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all orders with an overall payment status, the latest payment method and line counts."""
    mall = Mall(spark, data_dir)
    return summaries.order_payment_status(
        mall.orders, mall.customers, mall.order_items, mall.payments
    )


def warehouse_build(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Build and test the full warehouse, and return one row of totals per output table."""
    return warehouse.build_warehouse(
        spark, data_dir, create_scratch_folder(spark, "warehouse"), as_of
    )


def _get_orders_and_lines(mall: Mall) -> tuple[DataFrame, DataFrame]:
    orders = facts.get_booked_orders(mall.orders)
    return orders, facts.get_booked_lines(mall.order_items, orders)


def _build_customer_history(mall: Mall, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    return dimensions.build_customer_history(
        mall.all_rows("mall_customers"), mall.all_rows("mall_addresses"), as_of
    )


def _build_product_history(mall: Mall) -> DataFrame:
    return dimensions.build_product_history(
        mall.all_rows("mall_products"), mall.categories
    )
