"""Freshness thresholds and monitors for the mall source tables."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from martsmith.functions.times import DAY, HOUR, WEEK
from martsmith.operators import monitors
from martsmith.operators.frames import union_with_label
from martsmith.operators.freshness import FreshnessThresholds
from martsmith.operators.monitors import MonitoringWindow
from martsmith.sources.mall import Mall

# Load timestamp column and freshness thresholds for each table.
FRESHNESS = {
    "mall_customers": (
        "updated_at",
        FreshnessThresholds(warn_after=24, error_after=48),
    ),
    "mall_orders": ("updated_at", FreshnessThresholds(warn_after=2, error_after=4)),
    "mall_order_items": (
        "created_at",
        FreshnessThresholds(warn_after=2, error_after=4),
    ),
    "mall_payments": ("updated_at", FreshnessThresholds(warn_after=3, error_after=6)),
}

LIVE_ORDER_STATUSES = ("pending", "processing", "shipped", "delivered")


def source_freshness(
    mall: Mall, now: datetime, tables: Iterable[str] = tuple(FRESHNESS)
) -> DataFrame:
    """Check each source table's freshness against its thresholds."""
    freshness_by_table = {}
    for table in tables:
        column, thresholds = FRESHNESS[table]
        freshness_by_table[table] = thresholds.measure(mall.current(table), column, now)
    return union_with_label("table_name", freshness_by_table)


def monitor_volume(mall: Mall, now: datetime) -> DataFrame:
    """Monitor new row counts: daily for customers and products, hourly for payments to catch a stalled feed quickly."""
    daily_window = MonitoringWindow(now, DAY)
    hourly_window = MonitoringWindow(now, HOUR, detection=2 * HOUR, sensitivity=2)
    metrics_by_table = {
        "mall_customers": monitors.volume_metrics(
            mall.customers, "registration_date", daily_window
        ),
        "mall_products": monitors.volume_metrics(
            mall.products, "created_at", daily_window
        ),
        "mall_payments": monitors.volume_metrics(
            mall.payments, "created_at", hourly_window
        ),
    }
    return union_with_label("table_name", metrics_by_table)


def monitor_seasonal_order_volume(orders: DataFrame, now: datetime) -> DataFrame:
    """Compare the last day's hourly order counts with the same hour on the previous seven days."""
    window = MonitoringWindow(
        now, HOUR, training=WEEK, detection=DAY, sensitivity=2.5, season=DAY
    )
    return monitors.volume_metrics(orders, "created_at", window)


def monitor_volume_by_status(mall: Mall, now: datetime) -> DataFrame:
    """Monitor row counts by status, and also by method for payments, since totals can mask a failure in one group."""

    def monitor_by_status(
        df: DataFrame, status_column: str, time_column: str, window: MonitoringWindow
    ) -> DataFrame:
        payment_method = (
            col("payment_method")
            if "payment_method" in df.columns
            else lit(None).cast("string")
        )
        dimensions = {"status": col(status_column), "payment_method": payment_method}
        return monitors.volume_metrics(
            df.withColumns(dimensions), time_column, window, by=list(dimensions)
        )

    live_orders = mall.orders.filter(col("order_status").isin(*LIVE_ORDER_STATUSES))
    metrics_by_table = {
        "mall_customers": monitor_by_status(
            mall.customers, "status", "registration_date", MonitoringWindow(now, DAY)
        ),
        "mall_orders": monitor_by_status(
            live_orders, "order_status", "created_at", MonitoringWindow(now, HOUR)
        ),
        "mall_payments": monitor_by_status(
            mall.payments, "payment_status", "created_at", MonitoringWindow(now, HOUR)
        ),
    }
    return union_with_label("table_name", metrics_by_table)


def monitor_column_metrics(mall: Mall, now: datetime) -> DataFrame:
    """Monitor daily nulls, blanks and lengths for new customers, and nulls, zeros and negatives for new products."""
    customers = mall.customers.select(
        "registration_date", "customer_name", "email", "phone", "status"
    )
    products = mall.products.select(
        "created_at", "unit_price", "cost", "stock_quantity"
    )
    metrics_by_table = {
        "mall_customers": monitors.column_metrics(
            customers, "registration_date", MonitoringWindow(now, DAY)
        ),
        "mall_products": monitors.column_metrics(
            products, "created_at", MonitoringWindow(now, DAY)
        ),
    }
    return union_with_label("table_name", metrics_by_table)


def monitor_arrival_gaps(mall: Mall, now: datetime) -> DataFrame:
    """Monitor orders and customers for unusually long gaps since the last new row, measured at the end of each hour."""
    gaps_by_table = {
        table: monitors.arrival_gaps(
            mall.current(table), "created_at", MonitoringWindow(now, HOUR)
        )
        for table in ("mall_orders", "mall_customers")
    }
    return union_with_label("table_name", gaps_by_table)


def monitor_payment_booking_lag(payments: DataFrame, now: datetime) -> DataFrame:
    """Monitor payments by hour for an unusually long lag between ``payment_date`` and ``created_at``."""
    return monitors.event_lag(
        payments, "payment_date", "created_at", MonitoringWindow(now, HOUR)
    )
