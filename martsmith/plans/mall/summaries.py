"""Summary marts with one row per current customer, product or order, built directly from the raw tables.

Unlike the dimensional marts, these keep invalid rows, because the downstream quality checks and dashboards
need to reflect the unfiltered source data.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, count_distinct, max_by, struct

from martsmith.functions.labels import first_matching_label
from martsmith.functions.numbers import rounded_ratio
from martsmith.operators.frames import fill_nulls_with_zero
from martsmith.operators.joins import lookup
from martsmith.plans.mall.dimensions import PRODUCT_SALTING
from martsmith.plans.mall.facts import BY_LINE, BY_ORDER
from martsmith.plans.mall.staging import customer_age, profit_margin

VOID_STATUSES = ("cancelled", "refunded")

# Highest priority first. An order takes the highest-priority status among its payments.
PAYMENT_STATUS_PRIORITY = ("completed", "failed", "refunded")

_AMOUNT_TYPE = "decimal(15,2)"


def exclude_void_orders(orders: DataFrame) -> DataFrame:
    """Filter out cancelled and refunded orders."""
    return orders.filter(~col("order_status").isin(*VOID_STATUSES))


def customer_lifetime_value(
    customers: DataFrame, orders: DataFrame, payments: DataFrame, as_of: date
) -> DataFrame:
    """Aggregate non-void orders per customer. Lifetime value is the sum of completed payments on those orders."""
    payment_totals = (
        payments.filter(col("payment_status") == "completed")
        .groupBy("order_id")
        .agg(F.sum("payment_amount").alias("paid"))
    )
    customer_totals = (
        exclude_void_orders(orders)
        .join(payment_totals, "order_id", "left")
        .groupBy("customer_id")
        .agg(
            F.min("order_date").alias("first_order_date"),
            F.max("order_date").alias("last_order_date"),
            count("*").alias("total_orders"),
            F.sum("total_amount").cast(_AMOUNT_TYPE).alias("total_amount"),
            rounded_ratio(F.sum("total_amount"), count("*"))
            .cast(_AMOUNT_TYPE)
            .alias("avg_order_amount"),
            F.sum("paid").cast(_AMOUNT_TYPE).alias("customer_lifetime_value"),
        )
    )
    customer_attributes = customers.select(
        "customer_id",
        "customer_name",
        "email",
        "registration_date",
        "status",
        customer_age(as_of).alias("age"),
    )
    joined = customer_attributes.join(customer_totals, "customer_id", "left")
    return fill_nulls_with_zero(
        joined,
        "total_orders",
        "total_amount",
        "avg_order_amount",
        "customer_lifetime_value",
    )


def product_profit(
    products: DataFrame, categories: DataFrame, orders: DataFrame, items: DataFrame
) -> DataFrame:
    """Aggregate non-void sales per product, and compute profit from actual sale prices and current cost.

    Unit cost is constant per product, so it is applied after aggregation. This avoids joining order lines to
    products, where a bestseller would be a hot key.
    """
    sales = (
        lookup(
            items,
            exclude_void_orders(orders).select("order_id"),
            "order_id",
            "left_semi",
            salting=BY_LINE.as_in(items),
        )
        .groupBy("product_id")
        .agg(
            F.sum("quantity").alias("total_sold_quantity"),
            F.sum("line_total").cast(_AMOUNT_TYPE).alias("total_revenue"),
            count_distinct("order_id").alias("total_orders"),
            F.sum(col("unit_price") * col("quantity")).alias("charged"),
        )
    )
    enriched_products = lookup(
        products,
        categories.select("category_id", "category_name"),
        "category_id",
        salting=PRODUCT_SALTING,
    )
    profit = col("charged") - col("cost") * col("total_sold_quantity")
    joined = enriched_products.join(sales, "product_id", "left").select(
        "product_id",
        "product_name",
        "category_name",
        "unit_price",
        "cost",
        profit_margin().alias("profit_margin"),
        "stock_quantity",
        (col("status") == "active").alias("is_active"),
        "total_sold_quantity",
        "total_revenue",
        "total_orders",
        profit.cast(_AMOUNT_TYPE).alias("total_profit"),
    )
    return fill_nulls_with_zero(
        joined, "total_sold_quantity", "total_revenue", "total_orders", "total_profit"
    )


def order_payment_status(
    orders: DataFrame, customers: DataFrame, items: DataFrame, payments: DataFrame
) -> DataFrame:
    """Return each order with its overall payment status, latest payment method, item count and total quantity."""
    has_status = {
        status: bool_or(col("payment_status") == status)
        for status in PAYMENT_STATUS_PRIORITY
    }
    payment_summary = payments.groupBy("order_id").agg(
        first_matching_label(has_status, "pending").alias("payment_status"),
        max_by("payment_method", struct("payment_date", "payment_id")).alias(
            "payment_method"
        ),
        F.max("payment_date").alias("payment_date"),
    )
    item_summary = items.groupBy("order_id").agg(
        count("*").alias("item_count"), F.sum("quantity").alias("total_quantity")
    )
    enriched_orders = orders.join(payment_summary, "order_id", "left").join(
        item_summary, "order_id", "left"
    )
    customer_names = customers.select("customer_id", "customer_name")
    joined = lookup(
        enriched_orders, customer_names, "customer_id", salting=BY_ORDER.as_in(orders)
    ).select(
        "order_id",
        "customer_id",
        "customer_name",
        "order_date",
        "order_status",
        "total_amount",
        "shipping_fee",
        "tax_amount",
        "payment_status",
        "payment_method",
        "payment_date",
        "item_count",
        "total_quantity",
    )
    return fill_nulls_with_zero(joined, "item_count", "total_quantity")
