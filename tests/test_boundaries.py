"""Boundary and precedence tests for the business rules, with hand-calculated expected values."""

from __future__ import annotations

from datetime import date, timedelta
from decimal import Decimal

import pytest

from martsmith.operators.history import OPEN_VALID_TO
from martsmith.plans.mall import (
    dimensions,
    facts,
    inventory,
    marketing,
    operations,
    sales,
)
from martsmith.plans.monitoring import orders as order_monitors
from martsmith.plans.monitoring import reports
from martsmith.plans.quality import business_rules
from martsmith.sources.mall import Mall
from tests.awkward_data import NOW, TODAY, write_tables
from tests.comparison import collect_sorted_rows, utc

ORDER_ITEMS_SCHEMA = "order_item_id long, order_id long, customer_id long, product_id long, order_date date, quantity int"


def days_before_today(days: int) -> date:
    return TODAY - timedelta(days=days)


def make_daily_orders(counts: dict[int, int], amount: int = 1) -> list[dict]:
    """Build order rows from a mapping of days ago to order count."""
    order_dates = [
        days_before_today(days_ago)
        for days_ago, count in counts.items()
        for _ in range(count)
    ]
    return [
        {"order_id": n, "order_date": day, "total_amount": amount, "created_at": NOW}
        for n, day in enumerate(order_dates)
    ]


@pytest.fixture
def versions(frame):
    """Return a factory that builds one open SCD2 version per ID, valid from 2020, with each attribute set to the ID."""

    def make_versions(key_column: str, ids, attributes: str):
        schema = ", ".join(f"{name} long" for name in [key_column, *attributes.split()])
        rows = (
            (*[n] * (1 + len(attributes.split())), utc("2020-01-01"), OPEN_VALID_TO)
            for n in ids
        )
        return frame(f"{schema}, valid_from timestamp, valid_to timestamp", *rows)

    return make_versions


def test_customer_rfm_scores_and_segments(source, frame, versions):
    # (days since last order, order count, spend in yen, expected RFM score, customer segment, value segment)
    cases = [
        (30, 10, 100_000, "555", "Champions", "High Value"),
        (31, 9, 99_999, "444", "Champions", "Medium Value"),
        (60, 5, 50_000, "444", "Champions", "Medium Value"),
        (61, 4, 49_999, "333", "Loyal Customers", "Low Value"),
        (90, 3, 20_000, "333", "Loyal Customers", "Low Value"),
        (91, 2, 19_999, "222", "Lost Customers", "Low Value"),
        (180, 3, 10_000, "232", "At Risk", "Low Value"),
        (181, 1, 9_999, "111", "Lost Customers", "Low Value"),
        (60, 2, 100_000, "425", "New Customers", "High Value"),
        (61, 2, 100_000, "325", "Potential Loyalists", "High Value"),
        (60, 3, 10_000, "432", "Potential Loyalists", "Low Value"),
        (90, 3, 10_000, "332", "Potential Loyalists", "Low Value"),
    ]
    orders = [
        {
            "customer_id": customer_id,
            "order_date": days_before_today(recency_days + n),
            "total_amount": 0 if n else spend,
        }
        for customer_id, (recency_days, order_count, spend, *_) in enumerate(cases)
        for n in range(order_count)
    ]
    customers = versions(
        "customer_id",
        range(13),
        "customer_name customer_status customer_tenure_segment region",
    )
    segments = marketing.customer_segments(
        source("mall_orders", *orders), frame(ORDER_ITEMS_SCHEMA), customers, TODAY
    )
    assert collect_sorted_rows(
        segments,
        "customer_id",
        "rfm_score",
        "customer_segment",
        "customer_value_segment",
    ) == [
        *((customer_id, *case[3:]) for customer_id, case in enumerate(cases)),
        (12, "111", "Lost Customers", "Low Value"),
    ]


def test_abc_classes_and_lifecycle_stages(frame, versions):
    """With 11 products, the third has a percent rank of 0.2 and the sixth 0.5. The last product has no sales."""
    days_since_last_sale = [0, 30, 31, 90, 91, 180, 181, 0, 0, 0]
    rows = (
        (n, n, 1, n, days_before_today(days), 1, 100 - n, 100 - n)
        for n, days in enumerate(days_since_last_sale)
    )
    attributes = "product_name sku unit_price price_tier category_name supplier_name product_status"
    order_items = frame(f"{ORDER_ITEMS_SCHEMA}, unit_price int, line_total int", *rows)
    performance = sales.product_performance(
        order_items, versions("product_id", range(11), attributes), TODAY
    )
    _, classes, stages = zip(
        *collect_sorted_rows(
            performance, "product_id", "abc_category", "product_lifecycle_stage"
        )
    )
    assert "".join(classes) == "AAABBBCCCCC"
    assert stages[:7] == (
        "Active",
        "Active",
        "Declining",
        "Declining",
        "At Risk",
        "At Risk",
        "Inactive",
    )
    assert stages[7:] == ("Active", "Active", "Active", "Inactive")


def test_fulfillment_status_precedence_and_delivery_speed(source, versions):
    # (payment statuses, shipment statuses, days to delivery, expected fulfillment status, expected delivery speed)
    cases = [
        ("completed failed", "returned delivered", 3, "returned", "fast"),
        ("completed failed", "delivered", 4, "completed", "standard"),
        ("failed", "delivered", 7, "delivered_without_payment", "standard"),
        ("completed", "delivered", 8, "completed", "slow"),
        ("", "delivered", 14, "delivered_without_payment", "slow"),
        ("", "returned", 15, "returned", "very_slow"),
        ("completed failed", "shipped", None, "paid_not_shipped", "not_delivered"),
        ("failed pending", "shipped", None, "payment_failed", "not_delivered"),
        ("pending", "", None, "pending", "not_delivered"),
    ]
    orders, payments, shipments = [], [], []
    for order_id, (payment_statuses, shipment_statuses, days, *_) in enumerate(cases):
        order = {
            "order_id": order_id,
            "customer_id": 1,
            "order_date": days_before_today(20),
            "total_amount": 5,
        }
        orders.append(order)
        order |= {
            "payment_amount": 5,
            "payment_date": TODAY,
            "actual_delivery_date": days and days_before_today(20 - days),
        }
        payments += [
            order | {"payment_status": status} for status in payment_statuses.split()
        ]
        shipments += [
            order | {"shipment_status": status, "shipped_date": days_before_today(20)}
            for status in shipment_statuses.split()
        ]
    booked_orders = facts.get_booked_orders(source("mall_orders", *orders))
    fulfillment = facts.with_fulfillment(
        booked_orders,
        source("mall_payments", *payments),
        source("mall_shipments", *shipments),
    )
    mart = operations.order_processing(
        fulfillment, versions("customer_id", [1], "customer_name region prefecture")
    )
    assert collect_sorted_rows(
        mart, "order_id", "fulfillment_status", "delivery_speed_category"
    ) == [(order_id, *case[3:]) for order_id, case in enumerate(cases)]


def test_moving_averages_over_sales_days_and_calendar_days(source, frame):
    """The input has one order every other day, ending today, with amounts of 1, 2, ... 31 yen."""
    orders = source(
        "mall_orders",
        *(
            {"order_date": days_before_today(62 - 2 * n), "total_amount": n}
            for n in range(1, 32)
        ),
    )
    columns = (
        "date_key",
        "prev_day_sales",
        "sales_change",
        "sales_7day_avg",
        "sales_30day_avg",
    )
    daily_sales = collect_sorted_rows(
        sales.daily_sales(orders, frame(f"{ORDER_ITEMS_SCHEMA}, line_total int")),
        *columns,
    )
    assert (daily_sales[0], daily_sales[-1]) == (
        (days_before_today(60), None, None, 1, 1),
        (TODAY, 30, 1, 28, 16.5),
    )
    assert collect_sorted_rows(sales.calendar_sales(orders, TODAY), *columns)[-1] == (
        TODAY,
        0,
        31,
        pytest.approx(118 / 7),
        12,
    )


def test_category_rollup_counts_each_order_once_per_ancestor(source, frame, versions):
    """Category 1 is the parent of 2 and 3, and 2 is the parent of 4. Product n belongs to category n."""
    parents = {1: None, 2: 1, 3: 1, 4: 2, 5: None}
    categories = (
        {"category_id": n, "parent_category_id": parent, "category_code": "c"}
        for n, parent in parents.items()
    )
    item_sales = [(1, 4, 1), (1, 3, 10), (1, 2, 100), (2, 4, 1000)]
    rows = (
        (total, order_id, 1, product_id, TODAY, 1, total)
        for order_id, product_id, total in item_sales
    )
    order_items = frame(f"{ORDER_ITEMS_SCHEMA}, line_total int", *rows)
    orders = source(
        "mall_orders",
        *({"order_id": order_id, "order_date": TODAY} for order_id in (1, 2)),
    )
    tree = dimensions.build_category_tree(source("mall_categories", *categories))
    rollup = sales.category_sales_rollup(
        orders, order_items, versions("product_id", parents, "category_id"), tree
    )
    assert collect_sorted_rows(
        rollup, "category_id", "own_sales", "total_sales", "order_count"
    ) == [
        (1, 0, 1111, 2),
        (2, 100, 1101, 2),
        (3, 10, 10, 1),
        (4, 1001, 1001, 2),
        (5, 0, 0, 0),
    ]


def test_flags_daily_changes_over_50_percent_when_previous_value_is_positive(source):
    totals = [100, 150, 226, 113, 56, 0, 9]
    rows = (
        {"order_date": days_before_today(20 - 2 * n), "total_amount": total}
        for n, total in enumerate(totals)
    )
    orders = source("mall_orders", *rows)
    assert collect_sorted_rows(
        order_monitors.daily_value_changes(orders), "daily_value"
    ) == [(0,), (56,), (226,)]


@pytest.mark.parametrize(
    ("count", "status"),
    [(1, "VOLUME_DROP"), (2, "NORMAL"), (8, "NORMAL"), (9, "VOLUME_SPIKE")],
)
def test_daily_volume_baseline_uses_previous_six_order_days(source, count, status):
    orders = source(
        "mall_orders",
        *make_daily_orders({9: 50, 8: 9, 5: 3, 4: 3, 3: 3, 2: 3, 1: 3, 0: count}),
    )
    assert collect_sorted_rows(order_monitors.trailing_volume(orders))[-1] == (
        TODAY,
        count,
        4,
        status,
    )


def test_weekday_anomaly_is_detected_with_six_samples_but_not_five(source):
    """A single outlier among n samples has a z-score of (n - 1) / sqrt(n): 2.04 for n = 6 and 1.79 for n = 5."""
    counts = (
        {7 * week: 1 for week in range(6)}
        | {7 * week + 1: 1 for week in range(5)}
        | {0: 3, 1: 9}
    )
    anomalies = order_monitors.weekday_volume(
        source("mall_orders", *make_daily_orders(counts))
    )
    assert collect_sorted_rows(anomalies, "metric_date", "z_score") == [
        (TODAY, pytest.approx(5 / 6**0.5))
    ]


@pytest.mark.parametrize(
    ("at_noon", "status"), [(16, "NORMAL"), (15, "ANOMALY_DETECTED")]
)
def test_flags_over_10_percent_of_orders_between_2am_and_7am(source, at_noon, status):
    times = ["01:59:59", "02:00", "06:59:59", "07:00", *["12:00"] * at_noon]
    orders = source(
        "mall_orders", *({"created_at": utc(f"2024-01-01T{time}")} for time in times)
    )
    assert collect_sorted_rows(
        order_monitors.night_share(orders), "night_order_count", "anomaly_status"
    ) == [(2, status)]


@pytest.mark.parametrize(
    ("total", "verdict"),
    [(142, None), (143, "unusually_high_sales"), (57, "unusually_low_sales")],
)
def test_flags_monthly_sales_beyond_three_stddevs_of_prior_years(
    source, total, verdict
):
    """The two Decembers in the lookback window have a mean of 100 and a standard deviation of 14.14."""
    totals = {date(2022, 12, 31): 90, date(2023, 12, 1): 110, TODAY: total}
    totals |= {date(2022, 12, 30): 999, date(2024, 11, 30): 999}
    orders = source(
        "mall_orders",
        *(
            {"order_date": day, "total_amount": amount}
            for day, amount in totals.items()
        ),
    )
    assert collect_sorted_rows(
        order_monitors.month_against_past_years(orders, TODAY), "anomaly_type"
    ) == [(verdict,)]


@pytest.mark.parametrize(
    ("others", "hours", "severity"),
    [(9, 6, None), (10, 7, "MEDIUM"), (25, 12, "MEDIUM"), (26, 13, "CRITICAL")],
)
def test_anomaly_report_severity_for_outliers_and_stale_orders(
    source, others, hours, severity
):
    """A single outlier among n amounts has a z-score of 2.85 for n = 10, 3.02 for 11, 4.9 for 26 and 5.004 for 27."""
    orders = source(
        "mall_orders",
        *make_daily_orders({0: others}),
        *make_daily_orders({0: 1}, amount=50),
    )
    report = reports.anomaly_report(orders, utc("2024-12-31") + timedelta(hours=hours))
    expected = [
        (anomaly_type, severity)
        for anomaly_type in ("FRESHNESS_VIOLATION", "STATISTICAL_OUTLIER")
        if severity
    ]
    assert collect_sorted_rows(report, "anomaly_type", "severity_level") == expected


def test_operations_report_thresholds(spark, tmp_path):
    def make_row(age_hours: float, **fields: object) -> dict:
        written_at = NOW - timedelta(hours=age_hours)
        return {
            "created_at": written_at,
            "updated_at": written_at,
            "extracted_at": NOW,
            **fields,
        }

    orders = [
        order | make_row(12)
        for order in make_daily_orders({8: 50, 3: 3, 2: 3, 1: 1, 0: 1, -1: 1})
    ]
    for order, total in zip(orders, ["0", "-0.01", "1000000", "1000000.01"]):
        order["total_amount"] = Decimal(total)
    tables = {
        "mall_orders": orders,
        "mall_customers": [
            make_row(24, email=None if n < 2 else "a@b") for n in range(20)
        ],
        "mall_products": [
            make_row(0, unit_price=None if n < 1 else 1) for n in range(20)
        ],
        "mall_payments": [
            make_row(
                24.5,
                order_id=0,
                payment_status="completed",
                payment_amount=Decimal(amount),
            )
            for amount in ("0.01", "0.02")
        ],
    }
    report = reports.operations_report(Mall(spark, write_tables(tmp_path, tables)), NOW)
    assert collect_sorted_rows(report, "detail", "metric_value", "severity") == [
        ("customer_email_nulls", 10, "WARNING"),
        ("daily_orders", 1, "CRITICAL"),
        ("excessive_order_amounts", 1, "CRITICAL"),
        ("future_orders", 1, "CRITICAL"),
        ("mall_customers", 24, "WARNING"),
        ("mall_payments", 24.5, "CRITICAL"),
        ("negative_amounts", 1, "CRITICAL"),
        ("payment_amount_mismatch", 1, "CRITICAL"),
    ]


def test_payment_status_conflicts_and_reconciliation(source):
    # (order status, payment status, payment amount, expected conflict, expected reconciliation result)
    cases = [
        ("delivered", "completed", "100.01", None, None),
        ("delivered", "completed", "99.98", None, "UNDERPAID"),
        ("shipped", "completed", "101", None, "OVERPAID"),
        ("shipped", "completed", "101.01", "payment_amount_mismatch", "OVERPAID"),
        ("delivered", "failed", "100", None, "NO_PAYMENT"),
        ("delivered", None, "0", "payment_amount_mismatch", "NO_PAYMENT"),
        ("pending", "completed", "100", None, None),
        ("processing", "completed", "100.01", "overpayment", None),
        ("cancelled", "refunded", "0.01", "payment_for_cancelled_order", None),
        ("cancelled", "refunded", "0", None, None),
        ("refunded", "completed", "5", None, None),
    ]
    orders = [
        {"order_id": n, "order_status": case[0], "total_amount": 100}
        for n, case in enumerate(cases)
    ]
    orders.append({"order_id": 99, "order_status": "shipped", "total_amount": 1})
    payments = [
        {"order_id": n, "payment_status": status, "payment_amount": Decimal(amount)}
        for n, (_, status, amount, *_) in enumerate(cases)
        if status
    ]
    order_rows = ({"customer_id": 1, "order_date": TODAY} | order for order in orders)
    tables = source("mall_orders", *order_rows), source("mall_payments", *payments)
    conflicts = dict(
        collect_sorted_rows(
            business_rules.find_payment_status_conflicts(*tables),
            "order_id",
            "inconsistency_type",
        )
    )
    reconciliation = dict(
        collect_sorted_rows(
            business_rules.reconcile_payments(*tables),
            "order_id",
            "payment_status_analysis",
        )
    )
    assert [(conflicts.get(n), reconciliation.get(n)) for n in range(len(cases))] == [
        case[3:] for case in cases
    ]
    assert conflicts[99] == "missing_payment"


def test_reorder_level_is_inclusive_and_invalid_status_takes_precedence(source):
    # (stock, reserved, reorder level, expected status, shortfall, quantity to order)
    cases = [
        (10, 5, 4, "sufficient", 0, 0),
        (10, 5, 5, "reorder", 0, 20),
        (10, 10, 5, "reorder", 5, 20),
        (10, 0, None, "no_level", None, None),
        (10, 11, None, "invalid", None, None),
        (10, 0, -1, "invalid", None, None),
    ]
    rows = [
        dict(
            product_id=n,
            stock_quantity=stock,
            quantity_reserved=reserved,
            reorder_level=level,
            reorder_quantity=20,
        )
        for n, (stock, reserved, level, *_) in enumerate(cases)
    ]
    reorder_levels = source(
        "mall_reorder_levels",
        *(row for row in rows if row["reorder_level"] is not None),
    )
    status = inventory.inventory_status(source("mall_products", *rows), reorder_levels)
    assert collect_sorted_rows(
        status, "product_id", "stock_status", "shortfall", "quantity_to_order"
    ) == [(n, *case[3:]) for n, case in enumerate(cases)]
