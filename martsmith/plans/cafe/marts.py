"""Cafe staging models and the starter and tested marts, all built from the loaded tables.

The starter marts use currency units and fill missing totals with 0. The tested marts use cents and leave
missing totals null, which distinguishes "no order lines were received" from "no food was ordered".
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, when

from martsmith.functions.numbers import cents_to_units, money_sum
from martsmith.operators.frames import alias_columns, fill_nulls_with_zero
from martsmith.operators.joins import lookup
from martsmith.operators.ranking import with_group_row_number
from martsmith.plans.cafe.loading import AMOUNT_COLUMNS
from martsmith.sources.cafe import CUSTOMERS, ORDER_ITEMS, ORDERS, PRODUCTS, CafeTables

FOOD, BEVERAGE = "food", "beverage"
FOOD_PREFIX, BEVERAGE_PREFIX = "FOD-", "BEV-"
CUSTOMER_TYPES = NEW, RETURNING = "new", "returning"


def stage(loaded: CafeTables) -> CafeTables:
    """Build staging models from the loaded tables, selecting and renaming columns for analysts."""
    product_type = col("product_type")
    columns = {
        CUSTOMERS: ["customer_id", "customer_name"],
        ORDERS: [
            "order_id",
            "customer_id",
            *alias_columns(location_id="store_id"),
            "ordered_at",
            *AMOUNT_COLUMNS,
        ],
        ORDER_ITEMS: ["order_item_id", "order_id", "sku"],
        PRODUCTS: [
            "*",
            *alias_columns(
                is_food_item=product_type.eqNullSafe(FOOD),
                is_drink_item=product_type.eqNullSafe(BEVERAGE),
            ),
        ],
    }
    return {name: df.select(*columns[name]) for name, df in loaded.items()}


def convert_cents_to_units(orders: DataFrame) -> DataFrame:
    """Convert staged order amounts from cents to currency units."""
    return orders.withColumns(
        {amount: cents_to_units(col(amount)) for amount in AMOUNT_COLUMNS}
    )


def build_starter_orders(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Add item counts to orders already in currency units. Classifying by SKU prefix avoids a product join."""
    item_counts = items.groupBy("order_id").agg(
        count("*").alias("item_count"),
        count_if(col("sku").startswith(FOOD_PREFIX)).alias("food_count"),
        count_if(col("sku").startswith(BEVERAGE_PREFIX)).alias("beverage_count"),
    )
    joined = orders.select(
        "order_id", "customer_id", "ordered_at", *AMOUNT_COLUMNS
    ).join(item_counts, "order_id", "left")
    return fill_nulls_with_zero(joined, "item_count", "food_count", "beverage_count")


def build_starter_customers(customers: DataFrame, order_mart: DataFrame) -> DataFrame:
    """Compute each customer's lifetime totals from the starter order mart."""
    aggregations = {
        "number_of_orders": count("*"),
        "customer_lifetime_value": money_sum("order_total"),
        "total_items_ordered": F.sum("item_count"),
        "food_items": F.sum("food_count"),
        "beverage_items": F.sum("beverage_count"),
    }
    lifetime_totals = order_mart.groupBy("customer_id").agg(
        *alias_columns(
            first_order_date=F.min("ordered_at"),
            most_recent_order_date=F.max("ordered_at"),
            **aggregations,
        )
    )
    return fill_nulls_with_zero(
        customers.join(lifetime_totals, "customer_id", "left"), *aggregations
    )


def orders_mart(orders: DataFrame, items: DataFrame, products: DataFrame) -> DataFrame:
    """Enrich each order with item totals at product prices and a per-customer sequence number.

    The walk-in account holds a large share of all orders, so a window partitioned by customer would be too skewed.
    Only the three columns needed for numbering are sorted. Orders with a null id get no sequence number.
    """
    product_lookup = products.select("sku", "price", "is_food_item", "is_drink_item")
    item_totals = (
        lookup(items, product_lookup, "sku")
        .groupBy("order_id")
        .agg(
            F.sum("price").alias("order_items_subtotal"),
            count("*").alias("count_order_items"),
            count_if("is_food_item").alias("count_food_items"),
            count_if("is_drink_item").alias("count_drink_items"),
            (count_if("is_food_item") > 0).alias("is_food_order"),
            (count_if("is_drink_item") > 0).alias("is_drink_order"),
        )
    )
    sort_keys = ["ordered_at", "order_id"]
    ranked_orders = with_group_row_number(
        orders.select("customer_id", *sort_keys), "customer_id", sort_keys, "number"
    )
    order_numbers = ranked_orders.select(
        *alias_columns(numbered_id="order_id", customer_order_number="number")
    )
    enriched_orders = orders.join(item_totals, "order_id", "left")
    return enriched_orders.join(
        order_numbers, col("order_id") == col("numbered_id"), "left"
    ).drop("numbered_id")


def build_customer_mart(customers: DataFrame, order_mart: DataFrame) -> DataFrame:
    """Compute each customer's lifetime totals from the order mart and classify them as new or returning."""
    lifetime_totals = order_mart.groupBy("customer_id").agg(
        count("*").alias("count_lifetime_orders"),
        F.min("ordered_at").alias("first_ordered_at"),
        F.max("ordered_at").alias("last_ordered_at"),
        F.sum("subtotal").alias("lifetime_spend_pretax"),
        F.sum("tax_paid").alias("lifetime_tax_paid"),
        F.sum("order_total").alias("lifetime_spend"),
    )
    customer_type = when(col("count_lifetime_orders") > 1, RETURNING).otherwise(NEW)
    return customers.join(lifetime_totals, "customer_id", "left").withColumn(
        "customer_type", customer_type
    )
