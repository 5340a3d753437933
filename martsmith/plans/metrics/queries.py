"""Metric queries that run against a directory of the mall's source tables.

Each query computes the star schema tables it needs. To query a stored star schema instead, pass its
``Store.read`` to ``declarations.create_metrics_layer``.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last, desc

from martsmith.operators.ranking import with_report_position
from martsmith.operators.semantic import PERIOD, MetricsLayer, Request
from martsmith.plans.clock import DEFAULT_AS_OF
from martsmith.plans.mall.queries import customer_lifetime_value, product_profit
from martsmith.plans.metrics import dashboards
from martsmith.plans.metrics.declarations import MODELS, create_metrics_layer
from martsmith.plans.metrics.star import build_star, create_star_reader
from martsmith.sources.mall import Mall
from martsmith.sources.scratch import create_scratch_folder, create_scratch_store

ORDER_METRICS = ["revenue", "order_count", "avg_order_value"]

REPORTING_GRAINS = ["week", "month", "quarter", "year"]
REPORTING_DIMENSIONS = [
    "order_status",
    "order_size_segment",
    "prefecture",
    "region",
    "customer_status",
    "customer_tenure_segment",
]

DISPATCHED_BY_QUARTER_AND_REGION = Request(
    metrics=[*ORDER_METRICS, "item_revenue", "items_sold"],
    dimensions=["region"],
    grain="quarter",
    filters={"order_status": ["shipped", "delivered"]},
    order_by=[PERIOD, "-revenue"],
)


def metrics_build(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Write and validate the star schema; return one row of counts per table."""
    return build_star(
        spark, data_dir, create_scratch_folder(spark, "metrics-star"), as_of
    )


def validation(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Count duplicate or null primary keys and unmatched foreign keys for each semantic model."""
    build_table = create_star_reader(Mall(spark, data_dir), as_of)
    key_store = create_scratch_store(spark, "metrics-keys")
    # Several tests read each table, so materialize its key columns once.
    key_store.replace(
        {
            model.table: build_table(model.table).select(
                model.key, *model.references.values()
            )
            for model in MODELS
        }
    )
    return create_metrics_layer(key_store.read).validate()


def adhoc(
    spark: SparkSession,
    data_dir: str,
    request: Request = DISPATCHED_BY_QUARTER_AND_REGION,
    as_of: date = DEFAULT_AS_OF,
) -> DataFrame:
    """Run an ad hoc request. Defaults to order and line metrics for shipped or delivered orders by quarter and region."""
    return _load_metrics_layer(spark, data_dir, as_of).query(request)


def monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue, order count, average order value and delivered revenue per month."""
    request = Request([*ORDER_METRICS, "delivered_revenue"], grain="month")
    return (
        _load_metrics_layer(spark, data_dir)
        .query(request)
        .withColumnRenamed(PERIOD, "metric_month")
    )


def revenue_by_tenure(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Return revenue and order count per customer tenure segment, highest revenue first."""
    request = Request(["revenue", "order_count"], ["customer_tenure_segment"])
    segments = _load_metrics_layer(spark, data_dir, as_of).query(request)
    return with_report_position(
        segments, desc("revenue"), asc_nulls_last("customer_tenure_segment")
    )


def month_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly revenue by each customer's current region, with at most ten rows per month."""
    regional_revenue = _load_metrics_layer(spark, data_dir).query(
        Request(["revenue"], ["region"], grain="month")
    )
    return with_report_position(
        regional_revenue, PERIOD, asc_nulls_last("region")
    ).withColumnRenamed(PERIOD, "metric_month")


def top_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten category names by item revenue."""
    order_by = ["-item_revenue", "category_name"]
    request = Request(
        ["item_revenue", "items_sold"], ["category_name"], order_by=order_by, limit=10
    )
    return _load_metrics_layer(spark, data_dir).report(request)


def request_batch(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Return the order metrics by each order and customer reporting dimension, at four time grains."""
    return _load_metrics_layer(spark, data_dir, as_of).query_each(
        ORDER_METRICS, REPORTING_DIMENSIONS, REPORTING_GRAINS
    )


def profit_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dashboard chart data for profit and revenue per category."""
    return dashboards.profit_by_category(product_profit(spark, data_dir))


def top_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dashboard chart data for the top customers by order count."""
    return dashboards.top_customers(customer_lifetime_value(spark, data_dir))


def _load_metrics_layer(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> MetricsLayer:
    mall = Mall(spark, data_dir)
    return create_metrics_layer(
        create_star_reader(mall, as_of),
        origins={"product_id": mall.order_items, "customer_id": mall.orders},
    )
