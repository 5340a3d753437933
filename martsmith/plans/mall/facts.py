"""Order and order-line fact tables.

Lines, payments and shipments are each pre-aggregated to one row per order before being joined to orders. This
prevents join fan-out, reduces shuffle volume for orders with many lines, and leaves all four join inputs
partitioned by ``order_id``.

When given ``slices``, a model clusters its output for writing to a table partitioned by ``ORDER_MONTH``.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    col,
    count,
    count_if,
    datediff,
    trunc,
    when,
)

from martsmith.functions.labels import first_matching_label
from martsmith.functions.numbers import exact_mean, money_sum
from martsmith.operators.frames import alias_columns, fill_nulls_with_zero
from martsmith.operators.joins import Salting, lookup
from martsmith.operators.slices import MonthSlices
from martsmith.plans.mall.dates import in_calendar
from martsmith.plans.mall.dimensions import CUSTOMER_HISTORY, PRODUCT_HISTORY
from martsmith.plans.mall.staging import (
    quantity_type,
    stage_order_items,
    stage_orders,
    stage_payments,
    stage_shipments,
    filter_valid,
)
from martsmith.sources.tables import cluster_for_writing

# Salting for skewed joins: one customer may dominate the orders, and one order or product the lines.
BY_ORDER = Salting("order_id")
BY_LINE = Salting("order_item_id")

ORDER_MONTH = "order_month_start"

_PAYMENT_FLAGS = ["has_completed_payment", "has_failed_payment", "has_refunded_payment"]
_SHIPMENT_FLAGS = [
    "has_delivered_shipment",
    "has_returned_shipment",
    "has_delayed_shipment",
]

# Left-joins orders to a rollup that has one row per order.
RollupJoin = Callable[[DataFrame, DataFrame], DataFrame]


def aggregate_lines_by_order(items: DataFrame) -> DataFrame:
    """Stage raw order lines and aggregate the valid ones by order."""
    return (
        filter_valid(stage_order_items(items))
        .groupBy("order_id")
        .agg(
            count("*").alias("item_count"),
            F.sum("quantity").alias("total_quantity"),
            money_sum("line_total").alias("items_total"),
            F.min("unit_price").alias("min_item_price"),
            F.max("unit_price").alias("max_item_price"),
            exact_mean("unit_price").alias("avg_item_price"),
        )
    )


def payment_rollup(payments: DataFrame) -> DataFrame:
    """Stage raw payments and aggregate the valid ones by order, regardless of payment status."""
    return (
        filter_valid(stage_payments(payments))
        .groupBy("order_id")
        .agg(
            count("*").alias("payment_count"),
            money_sum("payment_amount").alias("total_paid_amount"),
            count_if(col("payment_category") == "cash").alias("cash_payment_count"),
            F.max(when(col("is_completed"), col("payment_date"))).alias(
                "latest_completed_payment_date"
            ),
            bool_or("is_completed").alias("has_completed_payment"),
            bool_or("is_failed").alias("has_failed_payment"),
            bool_or("is_refunded").alias("has_refunded_payment"),
            F.min("payment_method").alias("primary_payment_method"),
        )
    )


def shipment_rollup(shipments: DataFrame) -> DataFrame:
    """Stage raw shipments and aggregate the valid ones by order. A missing date counts as not delayed."""
    return (
        filter_valid(stage_shipments(shipments))
        .groupBy("order_id")
        .agg(
            count("*").alias("shipment_count"),
            F.min("shipped_date").alias("earliest_shipped_date"),
            F.max("actual_delivery_date").alias("latest_delivery_date"),
            avg("delivery_lead_time_days").alias("avg_delivery_lead_time_days"),
            bool_or("is_delivered").alias("has_delivered_shipment"),
            bool_or("is_returned").alias("has_returned_shipment"),
            bool_or(col("is_delayed").eqNullSafe(True)).alias("has_delayed_shipment"),
        )
    )


def _join_by_order(orders: DataFrame, rollup: DataFrame) -> DataFrame:
    return orders.join(rollup, "order_id", "left")


def with_line_totals(
    orders: DataFrame, items: DataFrame, join: RollupJoin = _join_by_order
) -> DataFrame:
    """Add line totals to staged orders and flag whether they match the subtotal (null for orders with no lines)."""
    joined = join(orders, aggregate_lines_by_order(items))
    flagged = joined.withColumn(
        "is_total_consistent", col("subtotal") == col("items_total")
    )
    return fill_nulls_with_zero(flagged, "item_count", "total_quantity", "items_total")


def with_fulfillment(
    orders: DataFrame,
    payments: DataFrame,
    shipments: DataFrame,
    join: RollupJoin = _join_by_order,
) -> DataFrame:
    """Add payment and shipment rollups, lead times and fulfillment status to staged orders."""
    joined = join(join(orders, payment_rollup(payments)), shipment_rollup(shipments))
    filled = fill_nulls_with_zero(
        joined, "payment_count", "total_paid_amount", "shipment_count"
    )
    is_delivered = col("has_delivered_shipment")
    is_paid = col("has_completed_payment")
    status_conditions = {
        "returned": col("has_returned_shipment"),
        "completed": is_delivered & is_paid,
        "delivered_without_payment": is_delivered,
        "paid_not_shipped": is_paid,
        "payment_failed": col("has_failed_payment"),
    }
    return filled.fillna(False, subset=_PAYMENT_FLAGS + _SHIPMENT_FLAGS).withColumns(
        {
            "order_to_shipment_lead_time_days": datediff(
                "earliest_shipped_date", "order_date"
            ),
            "order_to_delivery_lead_time_days": datediff(
                "latest_delivery_date", "order_date"
            ),
            "fulfillment_status": first_matching_label(status_conditions, "pending"),
        }
    )


def get_booked_orders(orders: DataFrame) -> DataFrame:
    """Stage raw orders and keep those eligible for the fact tables: valid and in the calendar range, in any status."""
    return filter_valid(stage_orders(orders)).filter(in_calendar("order_date"))


def get_booked_lines(items: DataFrame, booked_orders: DataFrame) -> DataFrame:
    """Stage raw lines and return the valid lines of booked orders, with each order's customer and date."""
    headers = booked_orders.select("order_id", "customer_id", "order_date")
    return lookup(
        filter_valid(stage_order_items(items)),
        headers,
        "order_id",
        "inner",
        salting=BY_LINE.as_in(items),
    )


def order_fact(
    booked_orders: DataFrame,
    items: DataFrame,
    payments: DataFrame,
    shipments: DataFrame,
    customers: DataFrame,
    slices: MonthSlices | None = None,
) -> DataFrame:
    """Build the order fact: one row per booked order, joined to the ``customers`` history as of the order date.

    The as-of join runs before the rollups widen the rows. With ``slices``, each order is shuffled only once, to
    its customer's slice, and the customer versions and rollups are co-partitioned with it.
    """
    if slices:
        assigned = slices.assign(
            booked_orders, "customer_id", BY_ORDER.as_in(booked_orders)
        )
        version = alias_columns(customer_version="version_no")
        versioned = CUSTOMER_HISTORY.join_as_of(
            slices.gather(assigned),
            customers,
            "order_date",
            version,
            slices=slices,
            assigned=assigned,
        )
        join = partial(slices.fetch, keys=["order_id"], how="left", assigned=assigned)
    else:
        versioned = with_customer_version(booked_orders, customers, booked_orders)
        join = _join_by_order
    enriched = with_fulfillment(
        with_line_totals(versioned, items, join), payments, shipments, join
    )
    if slices:
        enriched = enriched.sortWithinPartitions(ORDER_MONTH, "order_id")
    return enriched.select(
        "order_id",
        "order_number",
        "order_date",
        "customer_id",
        "customer_version",
        "order_status",
        "order_size_segment",
        "subtotal",
        "tax_amount",
        "shipping_fee",
        "total_amount",
        "item_count",
        "total_quantity",
        "items_total",
        "is_total_consistent",
        "payment_count",
        "total_paid_amount",
        *_PAYMENT_FLAGS,
        "primary_payment_method",
        "shipment_count",
        "earliest_shipped_date",
        "latest_delivery_date",
        *_SHIPMENT_FLAGS,
        "avg_delivery_lead_time_days",
        "order_to_shipment_lead_time_days",
        "order_to_delivery_lead_time_days",
        "fulfillment_status",
        CUSTOMER_HISTORY.surrogate_of("customer_version"),
        *partition_columns(slices),
    )


def order_item_fact(
    orders: DataFrame,
    items: DataFrame,
    customers: DataFrame,
    products: DataFrame,
    slices: MonthSlices | None = None,
) -> DataFrame:
    """Build the order-line fact: one row per booked line, with customer and product versions as of the order date.

    The customer version is resolved per order, before the join fans out to lines. ``orders`` is either the booked
    orders or the order fact, which already includes that version.
    """
    versioned = (
        orders
        if "customer_version" in orders.columns
        else with_customer_version(orders, customers, orders)
    )
    headers = versioned.select(
        "order_id", "customer_id", "order_date", "customer_version"
    )
    lines = lookup(
        filter_valid(stage_order_items(items)),
        headers,
        "order_id",
        "inner",
        salting=BY_LINE.as_in(items),
    )
    version = alias_columns(product_version="version_no")
    enriched = PRODUCT_HISTORY.join_as_of(
        lines, products, "order_date", version, "left", BY_LINE.as_in(items), slices
    )
    if slices:
        enriched = enriched.sortWithinPartitions(
            ORDER_MONTH, "order_id", "order_item_id"
        )
    return enriched.select(
        "order_item_id",
        "order_id",
        "product_id",
        "customer_id",
        "order_date",
        "customer_version",
        "product_version",
        "quantity",
        "unit_price",
        "line_total",
        quantity_type().alias("quantity_type"),
        CUSTOMER_HISTORY.surrogate_of("customer_version"),
        PRODUCT_HISTORY.surrogate_of("product_version"),
        *partition_columns(slices),
    )


def compute_order_slices(booked_orders: DataFrame) -> MonthSlices:
    """Compute the month slices for a table with one row per booked order."""
    return MonthSlices(booked_orders, "order_date", ORDER_MONTH)


def compute_line_slices(orders: DataFrame) -> MonthSlices:
    """Compute the month slices for a table with one row per booked line, weighted by the order fact's line counts."""
    return MonthSlices(orders, "order_date", ORDER_MONTH, weight="item_count")


def partition_columns(slices: MonthSlices | None) -> list[str]:
    """Return the partition columns to add to a model's output, or an empty list without ``slices``."""
    return [slices.month] if slices else []


def partition_by_order_month(fact: DataFrame) -> DataFrame:
    """Add ``ORDER_MONTH`` (the first day of the order's month) and cluster the fact by it for a partitioned write."""
    return cluster_for_writing(
        fact.withColumn(ORDER_MONTH, trunc("order_date", "month")), ORDER_MONTH
    )


def with_customer_version(
    orders: DataFrame, customers: DataFrame, booked_orders: DataFrame
) -> DataFrame:
    """Add the customer version and surrogate key as of the order date to ``orders`` derived from ``booked_orders``."""
    version = [*alias_columns(customer_version="version_no"), "customer_key"]
    return CUSTOMER_HISTORY.join_as_of(
        orders, customers, "order_date", version, salting=BY_ORDER.as_in(booked_orders)
    )
