"""The mall's semantic models: the entities, dimensions and metrics shared by all requests."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame

from martsmith.functions.numbers import MONEY_TOTAL_TYPE
from martsmith.operators.semantic import Metric, MetricsLayer, Ratio, SemanticModel
from martsmith.plans.mall.facts import ORDER_MONTH

CUSTOMERS = SemanticModel(
    table="metric_customers",
    entity="customer",
    key="customer_id",
    dimensions=[
        "prefecture",
        "region",
        "customer_status",
        "customer_tenure_segment",
        "registration_date",
    ],
    time="registration_date",
    metrics={"customer_count": Metric("count", "customer_id")},
)

PRODUCTS = SemanticModel(
    table="metric_products",
    entity="product",
    key="product_id",
    dimensions=["category_name", "supplier_name", "price_tier", "product_status"],
)

ORDERS = SemanticModel(
    table="metric_orders",
    entity="order",
    key="order_id",
    references={"customer": "customer_id"},
    dimensions=["order_status", "order_size_segment"],
    time="order_date",
    month=ORDER_MONTH,
    metrics={
        "revenue": Metric("sum", "total_amount", data_type=MONEY_TOTAL_TYPE),
        "delivered_revenue": Metric(
            "sum", "total_amount", "order_status = 'delivered'", MONEY_TOTAL_TYPE
        ),
        "order_count": Metric("count", "order_date"),
        "buyer_count": Metric("count_distinct", "customer_id"),
    },
)

ORDER_ITEMS = SemanticModel(
    table="metric_order_items",
    entity="order_item",
    key="order_item_id",
    references={
        "order": "order_id",
        "product": "product_id",
        "customer": "customer_id",
    },
    dimensions=["quantity_type"],
    time="order_date",
    month=ORDER_MONTH,
    metrics={
        "item_revenue": Metric("sum", "line_total", data_type=MONEY_TOTAL_TYPE),
        "items_sold": Metric("sum", "quantity"),
    },
)

MODELS = (CUSTOMERS, PRODUCTS, ORDERS, ORDER_ITEMS)
RATIOS = {"avg_order_value": Ratio("revenue", "order_count")}


def create_metrics_layer(
    read_table: Callable[[str], DataFrame],
    origins: Mapping[str, DataFrame] | None = None,
) -> MetricsLayer:
    """Create the metrics layer over a stored (``Store.read``) or on-demand (``star.create_star_reader``) star schema."""
    return MetricsLayer(MODELS, read_table, RATIOS, origins)
