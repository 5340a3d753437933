"""Example-based tests for the mall's business definitions. All customer and product data is synthetic."""

from __future__ import annotations

from datetime import date
from decimal import Decimal

import pytest

from martsmith.plans.mall import staging, summaries
from martsmith.plans.mall.dates import build_date_dimension
from tests.comparison import collect_sorted_rows, collect_values


def test_age_is_computed_as_of_given_date(source):
    customers = source(
        "mall_customers",
        {"birth_date": date(1992, 3, 1)},
        {"birth_date": date(1980, 11, 2)},
        {},
    )
    assert collect_values(
        staging.stage_customers(customers, as_of=date(2025, 11, 1)), "age"
    ) == [33, 44, None]


@pytest.mark.parametrize(
    ("price", "cost", "margin"),
    [
        (500, 350, "30.00"),
        (800, 799, "0.13"),
        (800, 801, "-0.13"),
        (500, 0, "100.00"),
        (500, None, "100.00"),
        (0, 80, "-100.00"),
        (0, None, "None"),
        (500, -1, "None"),
        (-5, 1, "None"),
    ],
)
def test_profit_margins(source, price, cost, margin):
    product = source("mall_products", {"unit_price": price, "cost": cost})
    assert str(collect_values(product, staging.profit_margin())[0]) == margin


def test_every_prefecture_has_one_region():
    prefectures = [
        prefecture for members in staging.REGIONS.values() for prefecture in members
    ]
    assert len(set(prefectures)) == len(prefectures) == 47


def test_fiscal_year_starts_in_april(spark):
    date_dim = build_date_dimension(spark, date(2024, 3, 31), date(2024, 4, 1))
    assert collect_sorted_rows(
        date_dim,
        "fiscal_year",
        "fiscal_quarter",
        "day_name",
        "weekday_flag",
        "is_month_end",
    ) == [
        (2023, 4, "日曜日", "休日", True),
        (2024, 1, "月曜日", "平日", False),
    ]


def test_lifetime_value_excludes_cancelled_and_refunded_orders_even_if_paid(source):
    statuses = {1: "shipped", 2: "cancelled", 3: "refunded"}
    orders = source(
        "mall_orders",
        *(
            {
                "order_id": n,
                "customer_id": 7,
                "order_status": statuses[n],
                "total_amount": 900,
            }
            for n in statuses
        ),
    )
    payment_rows = [(1, "completed", 400), (1, "completed", 500), (1, "failed", 900)]
    payment_rows += [(2, "completed", 900), (3, "completed", 900)]
    payments = source(
        "mall_payments",
        *(
            {"order_id": n, "payment_status": status, "payment_amount": amount}
            for n, status, amount in payment_rows
        ),
    )
    customers = source("mall_customers", {"customer_id": 7}, {"customer_id": 8})
    mart = summaries.customer_lifetime_value(
        customers, orders, payments, date(2025, 1, 1)
    )
    assert collect_sorted_rows(
        mart, "customer_id", "total_orders", "total_amount", "customer_lifetime_value"
    ) == [
        (7, 1, 900, 900),
        (8, 0, 0, 0),
    ]


def test_profit_uses_price_paid_not_list_price(source):
    products = source(
        "mall_products",
        {"product_id": 1, "unit_price": 900, "cost": 300},
        {"product_id": 2, "unit_price": 900},
    )
    orders = source("mall_orders", {"order_id": 1, "order_status": "delivered"})
    sale = {
        "order_id": 1,
        "quantity": 3,
        "unit_price": Decimal("450.50"),
        "line_total": Decimal("1351.50"),
    }
    items = source(
        "mall_order_items", {"product_id": 1, **sale}, {"product_id": 2, **sale}
    )
    mart = summaries.product_profit(products, source("mall_categories"), orders, items)
    assert collect_sorted_rows(mart, "product_id", "total_revenue", "total_profit") == [
        (1, Decimal("1351.50"), Decimal("451.50")),
        (2, Decimal("1351.50"), 0),
    ]
