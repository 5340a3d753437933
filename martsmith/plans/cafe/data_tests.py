"""Data quality tests for the cafe sources: uniqueness, referential integrity, accepted values and amounts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, least, lit, when

from martsmith.functions.labels import first_matching_label
from martsmith.operators import checks
from martsmith.operators.frames import alias_columns, union_all, fill_nulls_with_zero
from martsmith.operators.suites import FAIL, PASS, WARN
from martsmith.plans.cafe.loading import AMOUNT_COLUMNS, load_table
from martsmith.plans.cafe.marts import BEVERAGE, FOOD
from martsmith.sources.cafe import CUSTOMERS, ORDER_ITEMS, ORDERS, PRODUCTS, CafeTables

ALLOWED_SKU_PREFIXES = {FOOD: ["FOD", "SET"], BEVERAGE: ["BEV"]}

# A few unknown product types indicate new menu lines and only trigger a warning; more indicate a corrupt export.
TOLERATED_PRODUCT_TYPES = 5


def run_data_tests(raw: CafeTables) -> DataFrame:
    """Return one row per test with its number of ``failures`` and its ``status``.

    Uniqueness is tested on the raw tables because loading deduplicates them. Every batch contains a full
    customer snapshot, so only the latest snapshot is tested.
    """
    customers = raw[CUSTOMERS]
    latest_customers = customers.filter(
        col("batch_no") == customers.agg(F.max("batch_no")).scalar()
    )
    failures_by_test = {
        "unique_customers": checks.unique(latest_customers, "id"),
        "unique_orders": checks.unique(raw[ORDERS], "id"),
        "unique_order_items": checks.unique(raw[ORDER_ITEMS], "id"),
        "unique_products": checks.unique(raw[PRODUCTS], "sku"),
        "product_type_accepted": checks.accepted_values(
            load_table(PRODUCTS, raw[PRODUCTS]), "product_type", [FOOD, BEVERAGE]
        ),
    }
    results = [
        df.agg(*alias_columns(test_name=lit(name), failures=count("*")))
        for name, df in failures_by_test.items()
    ]
    results.append(_run_order_tests(load_table(ORDERS, raw[ORDERS]), customers))

    failure_count = col("failures")
    within_tolerance = (col("test_name") == "product_type_accepted") & (
        failure_count <= TOLERATED_PRODUCT_TYPES
    )
    status = first_matching_label(
        {PASS: failure_count == 0, WARN: within_tolerance}, FAIL
    )
    return union_all(results).withColumn("status", status)


def misfiled_skus(products: DataFrame, items: DataFrame) -> DataFrame:
    """Return loaded products whose SKU prefix does not match their type, with each one's order line count."""
    sku_types = products.select("sku", "product_type")
    mismatches = checks.find_invalid_prefixes(
        sku_types, "sku", by="product_type", allowed=ALLOWED_SKU_PREFIXES
    )
    line_counts = items.groupBy("sku").agg(count("*").alias("line_count"))
    return fill_nulls_with_zero(
        mismatches.join(line_counts, "sku", "left"), "line_count"
    )


def _run_order_tests(orders: DataFrame, raw_customers: DataFrame) -> DataFrame:
    """Run three tests in one pass over the orders, aggregating per customer before joining to customers."""
    per_customer = orders.groupBy("customer_id").agg(
        count("customer_id").alias("orders"),
        count_if(col("order_total") != col("subtotal") + col("tax_paid")).alias(
            "wrong_totals"
        ),
        count_if(least(*AMOUNT_COLUMNS) < 0).alias("negative"),
    )
    customer_ids = (
        raw_customers.select(col("id").alias("customer_id"))
        .distinct()
        .withColumn("known", lit(True))
    )

    def sum_or_zero(counts: Column | str) -> Column:
        return coalesce(F.sum(counts), lit(0))

    totals = per_customer.join(customer_ids, "customer_id", "left").agg(
        *alias_columns(
            order_customer_exists=sum_or_zero(
                when(col("known").isNull(), col("orders"))
            ),
            total_equals_subtotal_plus_tax=sum_or_zero("wrong_totals"),
            amounts_non_negative=sum_or_zero("negative"),
        )
    )
    return totals.unpivot([], None, "test_name", "failures")
