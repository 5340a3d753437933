"""Order fulfillment and audit marts. ``customers`` is the customer history."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, when

from martsmith.functions.labels import bucket_at_most
from martsmith.functions.numbers import money_sum
from martsmith.operators.frames import alias_columns
from martsmith.operators.history import is_current_version
from martsmith.operators.joins import Salting
from martsmith.operators.slices import MonthSlices
from martsmith.plans.mall.dates import calendar_attributes
from martsmith.plans.mall.dimensions import CUSTOMER_HISTORY
from martsmith.plans.mall.facts import BY_ORDER, partition_columns

# Upper bounds, in days from order to delivery.
DELIVERY_SPEEDS = {"fast": 3, "standard": 7, "slow": 14}


def order_processing(
    orders: DataFrame,
    customers: DataFrame,
    salting: Salting = BY_ORDER,
    slices: MonthSlices | None = None,
) -> DataFrame:
    """Return each order's status, delivery speed, issue flag and customer location as of the order date.

    ``orders`` is the order fact table, or booked orders with fulfillment columns. ``slices`` requires the fact table.
    """
    customer_columns = [
        "customer_name",
        *alias_columns(customer_region="region", customer_prefecture="prefecture"),
    ]
    lead_time_days = col("order_to_delivery_lead_time_days")
    delivery_speed = when(lead_time_days.isNull(), "not_delivered").otherwise(
        bucket_at_most(lead_time_days, DELIVERY_SPEEDS, "very_slow")
    )
    has_issue = (
        col("has_returned_shipment")
        | col("has_delayed_shipment")
        | col("has_failed_payment")
    )
    if slices:
        slice_assignment = slices.assign(orders, "customer_id", salting)
        enriched_orders = CUSTOMER_HISTORY.join_by_number(
            slices.gather(slice_assignment),
            customers,
            "customer_version",
            customer_columns,
            "left",
            slices,
            slice_assignment,
        )
    else:
        enriched_orders = CUSTOMER_HISTORY.join_as_of(
            orders, customers, "order_date", customer_columns, salting=salting
        )
    return enriched_orders.select(
        "order_id",
        "order_date",
        "customer_id",
        "customer_name",
        "customer_region",
        "customer_prefecture",
        *calendar_attributes("order_date", "year", "month", "weekday_flag"),
        "order_status",
        "fulfillment_status",
        "total_amount",
        "total_paid_amount",
        "payment_count",
        "shipment_count",
        "order_to_shipment_lead_time_days",
        "order_to_delivery_lead_time_days",
        *alias_columns(
            delivery_speed_category=delivery_speed, has_operational_issue=has_issue
        ),
        *partition_columns(slices),
    )


def region_then_and_now(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Aggregate booked orders by the customer's region at order time and their current region.

    This shows how much a report would change if it used current rather than point-in-time attributes. Orders
    are pre-aggregated per customer version, so the second join processes only a few rows per customer.
    """
    historical_columns = alias_columns(
        region_then="region",
        status_then="customer_status",
        is_superseded=~is_current_version(),
    )
    version_totals = (
        CUSTOMER_HISTORY.join_as_of(
            orders, customers, "order_date", historical_columns, salting=BY_ORDER
        )
        .groupBy("customer_id", "region_then", "status_then", "is_superseded")
        .agg(count("*").alias("orders"), F.sum("total_amount").alias("sales"))
    )
    current_customers = customers.filter(is_current_version()).select(
        "customer_id", *alias_columns(region_now="region", status_now="customer_status")
    )
    count_conditions = {
        "superseded_orders": col("is_superseded"),
        "status_changed_orders": col("status_then") != col("status_now"),
    }
    return (
        version_totals.join(current_customers, "customer_id", "left")
        .groupBy("region_then", "region_now")
        .agg(
            F.sum("orders").alias("order_count"),
            count_distinct("customer_id").alias("customer_count"),
            money_sum("sales").alias("total_sales"),
            *(
                F.sum(when(condition, col("orders")).otherwise(0)).alias(name)
                for name, condition in count_conditions.items()
            ),
        )
    )
