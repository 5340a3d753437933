"""Sales dashboard charts, defined as metric requests against the customer and product summary marts."""

from __future__ import annotations

from pyspark.sql import DataFrame

from martsmith.functions.numbers import MONEY_TOTAL_TYPE
from martsmith.operators.semantic import Metric, MetricsLayer, Request, SemanticModel

MAX_CHART_ROWS = 500

PRODUCT_SUMMARY = SemanticModel(
    table="mall_product_profit",
    entity="product",
    key="product_id",
    dimensions=["product_name", "category_name", "is_active"],
    metrics={
        "total_profit": Metric("sum", "total_profit", data_type=MONEY_TOTAL_TYPE),
        "total_revenue": Metric("sum", "total_revenue", data_type=MONEY_TOTAL_TYPE),
    },
)

CUSTOMER_SUMMARY = SemanticModel(
    table="mall_customer_lifetime_value",
    entity="customer",
    key="customer_id",
    dimensions=["customer_name", "status"],
    time="registration_date",
    metrics={
        "distinct_customers": Metric("count_distinct", "customer_id"),
        "customer_status": Metric("max", "status"),
        "total_orders": Metric("sum", "total_orders"),
        "total_amount": Metric("sum", "total_amount", data_type=MONEY_TOTAL_TYPE),
        "customer_lifetime_value": Metric(
            "sum", "customer_lifetime_value", data_type=MONEY_TOTAL_TYPE
        ),
    },
)


def profit_by_category(product_summary: DataFrame) -> DataFrame:
    """Return profit and revenue per category name, sorted by name."""
    request = Request(
        list(PRODUCT_SUMMARY.metrics),
        ["category_name"],
        order_by=["category_name"],
        limit=MAX_CHART_ROWS,
    )
    return MetricsLayer([PRODUCT_SUMMARY], lambda _: product_summary).report(request)


def top_customers(customer_summary: DataFrame) -> DataFrame:
    """Rank customers with a positive lifetime value by order count. Customers with the same name are grouped together."""
    request = Request(
        metrics=list(CUSTOMER_SUMMARY.metrics),
        dimensions=["customer_name"],
        having="customer_lifetime_value > 0",
        order_by=["-total_orders", "customer_name"],
        limit=MAX_CHART_ROWS,
    )
    return MetricsLayer([CUSTOMER_SUMMARY], lambda _: customer_summary).report(request)
