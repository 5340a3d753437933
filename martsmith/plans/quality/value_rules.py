"""Data quality checks for individual values and their distributions."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, trunc, when, year

from martsmith.functions import rules
from martsmith.functions.numbers import CENT, MONEY_TOTAL_TYPE, percentage
from martsmith.functions.times import utc_date
from martsmith.operators import checks, statistics
from martsmith.operators.frames import alias_columns, union_all, union_with_label
from martsmith.plans.mall.staging import customer_age, profit_margin
from martsmith.session import run_concurrently
from martsmith.sources.mall import Mall

# Disposable email domains.
BLOCKED_EMAIL_DOMAINS = (
    "spam.example",
    "fake.example",
    "test.test",
    "tempmail.example",
)

AMOUNT_COLUMNS = {
    "mall_orders": "total_amount",
    "mall_order_items": "line_total",
    "mall_payments": "payment_amount",
}
KEY_COLUMNS = {
    "mall_orders": ["order_id", "order_number", "customer_id"],
    "mall_order_items": ["order_item_id", "order_id", "product_id"],
    "mall_payments": ["order_id", "transaction_id"],
    "mall_shipments": ["order_id", "tracking_number"],
}


def check_contact_formats(customers: DataFrame) -> DataFrame:
    """Return one row per customer and violated contact rule, including the raw invalid value."""
    phone, email = col("phone"), col("email")
    contact_rules = {
        "phone_format": (phone, rules.malformed_phone(phone)),
        "email_domain": (
            email,
            rules.denied_email_domain(email, BLOCKED_EMAIL_DOMAINS),
        ),
        "email_length": (email, rules.invalid_length(email, 5, 100)),
    }
    return checks.find_rule_violations(customers, "customer_id", contact_rules)


def check_value_ranges(mall: Mall, as_of: date) -> DataFrame:
    """Return one row per range violation. Each table is scanned once, regardless of the number of rules."""
    age, margin = customer_age(as_of), col("margin")
    price = col("unit_price")
    total = col("total_amount")
    quantity = col("quantity")

    def find_violations(
        df: DataFrame, key: str, range_rules: Mapping[str, tuple[Column, Column]]
    ) -> DataFrame:
        violations = checks.find_rule_violations(df, key, range_rules)
        return violations.select(
            "rule", *alias_columns(row_id=key, value=col("value").cast("decimal(15,2)"))
        )

    product_rules = {
        "price_range": (price, rules.out_of_range(price, 0, 1_000_000)),
        "price_reasonable": (price, rules.invalid_amount(price, 1, 500_000)),
        "margin_range": (margin, rules.out_of_range(margin, -100, 100)),
        "margin_percentage": (margin, rules.invalid_percentage(margin)),
    }
    return union_all(
        [
            find_violations(
                mall.customers,
                "customer_id",
                {"age": (age, rules.out_of_range(age, 0, 150))},
            ),
            find_violations(
                mall.products.withColumn("margin", profit_margin()),
                "product_id",
                product_rules,
            ),
            find_violations(
                mall.orders,
                "order_id",
                {"order_total": (total, rules.out_of_range(total, 0, 1_000_000))},
            ),
            find_violations(
                mall.order_items,
                "order_item_id",
                {"quantity": (quantity, rules.out_of_range(quantity, 1, 100))},
            ),
        ]
    )


def check_derived_values(mall: Mall, as_of: date) -> DataFrame:
    """Find rows whose line total, margin or age differs from a simpler recalculation beyond rounding tolerance.

    The margin and age rules are regression checks that return no rows as long as the staging formulas are correct.
    """

    def find_mismatches(
        rule: str,
        df: DataFrame,
        key: str,
        recorded: Column,
        calculated: Column,
        tolerance: Decimal | int,
    ) -> DataFrame:
        amounts = {
            "recorded": recorded,
            "calculated": calculated,
            "difference": recorded - calculated,
        }
        return df.filter(F.abs(recorded - calculated) > tolerance).select(
            *alias_columns(
                rule=lit(rule),
                row_id=key,
                **{
                    name: value.cast(MONEY_TOTAL_TYPE)
                    for name, value in amounts.items()
                },
            )
        )

    price = col("unit_price")
    margin = when(price == 0, -100).otherwise(percentage(price - col("cost"), price))
    line_total = col("quantity") * price
    approx_age = as_of.year - year("birth_date")
    return union_all(
        [
            find_mismatches(
                "line_total",
                mall.order_items,
                "order_item_id",
                col("line_total"),
                line_total,
                CENT,
            ),
            find_mismatches(
                "profit_margin",
                mall.products,
                "product_id",
                profit_margin(),
                margin,
                CENT,
            ),
            find_mismatches(
                "age", mall.customers, "customer_id", customer_age(as_of), approx_age, 1
            ),
        ]
    )


def check_distributions(mall: Mall, as_of: date) -> DataFrame:
    """Compute five exact statistics and check each against its expected bounds."""
    customers = mall.customers.withColumn("age", customer_age(as_of))
    products = mall.products.withColumn("margin", profit_margin())
    price_p95, margin_median = run_concurrently(
        mall.spark,
        lambda: statistics.quantile(products, "unit_price", 0.95),
        lambda: statistics.quantile(products, "margin", 0.5),
    )
    expectations = {
        "age_mean": (statistics.mean(customers, "age"), 18, 80),
        "price_p95": (price_p95, 100, 50_000),
        "margin_median": (margin_median, 10, 70),
        "total_stddev": (statistics.stddev(mall.orders, "total_amount"), 100, 50_000),
        "quantity_mode": (statistics.mode(mall.order_items, "quantity"), 1, 3),
    }
    results = {
        name: statistics.check_bounds(*expectation)
        for name, expectation in expectations.items()
    }
    return union_with_label("check_name", results)


def amount_outliers(df: DataFrame, key: str, column: str) -> DataFrame:
    """Find rows whose amount is more than three standard deviations from the mean."""
    return checks.find_outliers(
        df.select(*alias_columns(row_id=key, value=col(column).cast("decimal(12,2)"))),
        "value",
    )


def find_price_and_total_outliers(mall: Mall) -> DataFrame:
    """Find outliers in product prices and order totals."""
    outliers_by_metric = {
        "product_price": amount_outliers(mall.products, "product_id", "unit_price"),
        "order_amount": amount_outliers(mall.orders, "order_id", "total_amount"),
    }
    return union_with_label("metric_name", outliers_by_metric)


def monthly_amount_quantiles(mall: Mall) -> DataFrame:
    """Estimate the median and 95th percentile of each amount column by creation month (UTC)."""
    month = trunc(utc_date("created_at"), "month").alias("month")
    estimates = {
        table: statistics.estimate_quantiles(
            mall.current(table), column, month, {"median": 0.5, "p95": 0.95}
        )
        for table, column in AMOUNT_COLUMNS.items()
    }
    return union_with_label("table_name", estimates)


def key_uniqueness(mall: Mall) -> DataFrame:
    """Estimate distinct counts for the key columns of the large tables."""
    estimates = {
        table: statistics.estimate_uniqueness(mall.current(table), keys)
        for table, keys in KEY_COLUMNS.items()
    }
    return union_with_label("table_name", estimates)
