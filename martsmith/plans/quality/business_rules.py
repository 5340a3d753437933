"""Business rules that span multiple rows or tables. Each rule returns its violations.

Payments and line items are aggregated per order before being joined to orders, so those joins are one-to-one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, sort_array

from martsmith.functions.labels import first_matching_label
from martsmith.functions.numbers import CENT, MONEY_TOTAL_TYPE, money_sum
from martsmith.operators import checks
from martsmith.operators.frames import alias_columns, fill_nulls_with_zero
from martsmith.operators.joins import Salting, lookup
from martsmith.plans.mall.dimensions import PRODUCT_SALTING, PRODUCT_BUSINESS_KEY
from martsmith.plans.mall.facts import aggregate_lines_by_order
from martsmith.plans.mall.staging import stage_orders, filter_valid
from martsmith.plans.mall.summaries import exclude_void_orders

# Maximum allowed difference, in yen, between a dispatched order's total and its payments.
DISPATCH_TOLERANCE = 1

# Payments can be heavily skewed toward a single order.
PAYMENT_SALTING = Salting("payment_id")


def duplicate_products(products: DataFrame) -> DataFrame:
    """Return each duplicated name and category combination with all of its product IDs.

    Keys are counted first so that IDs are collected only for duplicates. A group's IDs are stored in one row, at
    eight bytes each; if a group could reach tens of millions, use ``checks.find_duplicate_combinations``, which only counts.
    """
    duplicate_keys = checks.find_duplicate_combinations(products, PRODUCT_BUSINESS_KEY)
    duplicates = lookup(
        products,
        duplicate_keys,
        PRODUCT_BUSINESS_KEY,
        "left_semi",
        null_matches=True,
        salting=PRODUCT_SALTING,
    )
    return duplicates.groupBy(*PRODUCT_BUSINESS_KEY).agg(
        *alias_columns(
            product_count=F.count("*"),
            product_ids=sort_array(collect_list("product_id")),
        )
    )


def find_subtotal_mismatches(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Return valid orders whose subtotal differs from the sum of their valid line items beyond rounding tolerance."""
    subtotals = (
        aggregate_lines_by_order(items)
        .join(filter_valid(stage_orders(orders)), "order_id")
        .select(
            "order_id",
            *alias_columns(
                calculated_subtotal="items_total", recorded_subtotal="subtotal"
            ),
        )
    )
    mismatches = checks.agrees_with(
        subtotals, "calculated_subtotal", "recorded_subtotal"
    )
    return mismatches.withColumn("difference", col("difference").cast(MONEY_TOTAL_TYPE))


def find_payment_status_conflicts(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Return orders whose payments are inconsistent with the order status. Payments of every status are counted."""
    status = col("order_status")
    amount_due = col("order_total")
    amount_paid = col("payment_total")
    is_dispatched = status.isin("shipped", "delivered")
    conflict_conditions = {
        "payment_amount_mismatch": is_dispatched
        & (F.abs(amount_due - amount_paid) > DISPATCH_TOLERANCE),
        "missing_payment": is_dispatched & (col("payment_count") == 0),
        "overpayment": status.isin("pending", "processing")
        & (amount_paid > amount_due),
        "payment_for_cancelled_order": (status == "cancelled") & (amount_paid > 0),
    }
    order_totals = orders.select(
        "order_id", status, *alias_columns(order_total="total_amount")
    )
    return (
        _with_payment_totals(
            order_totals, payments, total="payment_total", count="payment_count"
        )
        .withColumn("inconsistency_type", first_matching_label(conflict_conditions))
        .filter(col("inconsistency_type").isNotNull())
    )


def reconcile_payments(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Return valid, non-void orders that are unpaid, underpaid or overpaid based on their completed payments."""
    order_totals = exclude_void_orders(filter_valid(stage_orders(orders))).select(
        "order_id", "customer_id", *alias_columns(order_total="total_amount")
    )
    joined = _with_payment_totals(
        order_totals,
        filter_completed_payments(payments),
        total="completed_payments_total",
        count="completed_payment_count",
    )
    shortfall = (col("order_total") - col("completed_payments_total")).cast(
        MONEY_TOTAL_TYPE
    )
    status = first_matching_label(
        {"NO_PAYMENT": col("completed_payment_count") == 0, "UNDERPAID": shortfall > 0},
        "OVERPAID",
    )
    classified = joined.withColumns(
        {"amount_difference": shortfall, "payment_status_analysis": status}
    )
    return classified.filter(F.abs("amount_difference") > CENT)


def filter_completed_payments(payments: DataFrame) -> DataFrame:
    """Return payments with status ``completed``."""
    return payments.filter(col("payment_status") == "completed")


def find_payment_mismatches(payments: DataFrame, orders: DataFrame) -> DataFrame:
    """Return individual payments whose amount differs from the order total. Payments with no matching order are ignored."""
    order_totals = orders.select("order_id", "customer_id", "total_amount")
    payment_amounts = payments.select("payment_id", "order_id", "payment_amount")
    joined = lookup(
        payment_amounts,
        order_totals,
        "order_id",
        "inner",
        salting=PAYMENT_SALTING.as_in(payments),
    )
    difference = (col("payment_amount") - col("total_amount")).cast("decimal(15,2)")
    return joined.select(
        "payment_id",
        "order_id",
        "customer_id",
        "payment_amount",
        "total_amount",
        difference.alias("difference"),
    ).filter(F.abs("difference") > CENT)


def _with_payment_totals(
    orders: DataFrame, payments: DataFrame, total: str, count: str
) -> DataFrame:
    payment_totals = payments.groupBy("order_id").agg(
        money_sum("payment_amount").alias(total), F.count("*").alias(count)
    )
    return fill_nulls_with_zero(
        orders.join(payment_totals, "order_id", "left"), total, count
    )
