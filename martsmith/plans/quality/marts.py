"""Inputs and model contracts for the three summary marts published by the quality builds."""

from __future__ import annotations

from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame

from martsmith.operators.schemas import ModelContract
from martsmith.plans.mall import summaries
from martsmith.sources.tables import Commit, Store

CUSTOMERS = "mall_customer_lifetime_value"
PRODUCTS = "mall_product_profit"
ORDERS = "mall_order_payment_status"

CONTRACTS = {
    CUSTOMERS: ModelContract(
        primary_key="customer_id",
        not_null=[
            "customer_name",
            "email",
            "registration_date",
            "status",
            "total_orders",
            "total_amount",
            "avg_order_amount",
            "customer_lifetime_value",
        ],
        schema="""
            customer_id bigint, customer_name string, email string, registration_date date, status string,
            age bigint, first_order_date date, last_order_date date, total_orders bigint,
            total_amount decimal(15,2), avg_order_amount decimal(15,2), customer_lifetime_value decimal(15,2)""",
    ),
    PRODUCTS: ModelContract(
        primary_key="product_id",
        not_null=[
            "product_name",
            "unit_price",
            "stock_quantity",
            "total_sold_quantity",
            "total_revenue",
            "total_orders",
            "total_profit",
        ],
        schema="""
            product_id bigint, product_name string, category_name string, unit_price decimal(10,2),
            cost decimal(10,2), profit_margin decimal(15,2), stock_quantity int, is_active boolean,
            total_sold_quantity bigint, total_revenue decimal(15,2), total_orders bigint,
            total_profit decimal(15,2)""",
    ),
    ORDERS: ModelContract(
        primary_key="order_id",
        not_null=[
            "customer_id",
            "order_date",
            "order_status",
            "total_amount",
            "item_count",
            "total_quantity",
        ],
        schema="""
            order_id bigint, customer_id bigint, customer_name string, order_date date, order_status string,
            total_amount decimal(12,2), shipping_fee decimal(8,2), tax_amount decimal(10,2),
            payment_status string, payment_method string, payment_date date, item_count bigint,
            total_quantity bigint""",
    ),
}


def publish_mart(
    name: str, read_table: Callable[[str], DataFrame], output: Store, as_of: date
) -> Commit:
    """Build a mart from the source tables returned by ``read_table`` and publish it if it satisfies its contract."""
    orders = read_table("mall_orders")
    if name == CUSTOMERS:
        mart_df = summaries.customer_lifetime_value(
            read_table("mall_customers"), orders, read_table("mall_payments"), as_of
        )
    elif name == PRODUCTS:
        products = read_table("mall_products")
        categories = read_table("mall_categories")
        mart_df = summaries.product_profit(
            products, categories, orders, read_table("mall_order_items")
        )
    else:
        items = read_table("mall_order_items")
        payments = read_table("mall_payments")
        mart_df = summaries.order_payment_status(
            orders, read_table("mall_customers"), items, payments
        )
    return CONTRACTS[name].publish(output.table(name), mart_df)
