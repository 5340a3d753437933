"""Tests for metrics layer requests, using a star schema small enough to verify by hand."""

from __future__ import annotations

from datetime import date

import pytest
from pyspark.sql.functions import col
from martsmith.operators.semantic import InvalidRequest, Request
from martsmith.plans.metrics.declarations import create_metrics_layer
from martsmith.plans.metrics.queries import adhoc
from tests.comparison import collect_sorted_rows

SUNDAY = date(2024, 1, 7)
MONDAY = date(2024, 1, 8)
APRIL = date(2024, 4, 1)


@pytest.fixture
def layer(frame):
    tables = {
        "metric_customers": frame(
            "customer_id int, region string", (1, "north"), (2, "south")
        ),
        "metric_orders": frame(
            "order_id int, customer_id int, order_date date, order_status string, total_amount int",
            (1, 1, SUNDAY, "delivered", 10),
            (2, 1, MONDAY, "pending", 20),
            (3, 2, MONDAY, "delivered", 60),
            (4, 404, APRIL, "pending", 5),
        ),
        "metric_order_items": frame(
            "order_id int, customer_id int, order_date date, quantity int",
            (1, 1, SUNDAY, 2),
            (1, 1, SUNDAY, 3),
        ),
    }
    return create_metrics_layer(tables.__getitem__)


def test_totals_without_grouping(layer):
    result = layer.query(
        Request(["revenue", "avg_order_value", "buyer_count", "items_sold"])
    )
    assert collect_sorted_rows(result) == [(95, 23.75, 3, 5)]


def test_metrics_at_different_grains_do_not_fan_out(layer):
    result = layer.query(Request(["revenue", "items_sold"], ["region"]))
    assert collect_sorted_rows(result) == [
        (None, 5, None),
        ("north", 30, 5),
        ("south", 60, None),
    ]


def test_weeks_start_on_monday_and_date_range_is_inclusive(layer):
    result = layer.query(
        Request(["avg_order_value"], grain="week", start=SUNDAY, end=MONDAY)
    )
    assert collect_sorted_rows(result) == [(date(2024, 1, 1), 10), (MONDAY, 40)]


def test_filters_support_joined_dimensions_and_null(layer):
    assert collect_sorted_rows(
        layer.query(Request(["revenue"], filters={"region": ["south", None]}))
    ) == [(65,)]


def test_having_order_by_and_limit(layer):
    request = Request(
        ["revenue"], ["region"], having="revenue < 60", order_by=["-revenue"], limit=1
    )
    assert collect_sorted_rows(layer.report(request)) == [(1, "north", 30)]
    with pytest.raises(InvalidRequest):
        layer.report(Request(["revenue"], ["region"], order_by=["-revenue"]))


@pytest.mark.parametrize(
    "metrics", [["avg_order_value", "delivered_revenue"], ["buyer_count", "items_sold"]]
)
def test_batch_query_matches_individual_requests(layer, metrics):
    dimensions = ["region", "order_status"]
    grains = ["day", "quarter"]
    batch = layer.query_each(metrics, dimensions, grains)
    for dimension in dimensions:
        for grain in grains:
            actual = batch.filter(
                (col("grain") == grain) & (col("dimension") == dimension)
            )
            expected = layer.query(Request(metrics, [dimension], grain))
            assert collect_sorted_rows(
                actual.drop("grain", "dimension")
            ) == collect_sorted_rows(expected)


@pytest.mark.parametrize(
    "refused",
    [
        Request([]),
        Request(["profit"]),
        Request(["revenue"], ["colour"]),
        Request(["revenue"], ["category_name"]),
        Request(["revenue"], filters={"price_tier": ["low"]}),
        Request(["revenue"], grain="decade"),
        Request(["revenue"], order_by=["-order_count"]),
    ],
)
def test_rejects_unknown_and_unreachable_names(layer, refused):
    with pytest.raises(InvalidRequest):
        layer.query(refused)


@pytest.mark.parametrize(
    "text",
    [
        "revenue",
        '{"metrics": "revenue"}',
        '{"metrics": ["revenue"], "filters": {"region": "north"}}',
        '{"metrics": ["revenue"], "group_by": ["region"]}',
        '{"metrics": ["revenue"], "start": "yesterday"}',
    ],
)
def test_rejects_malformed_json_requests(text):
    with pytest.raises(InvalidRequest):
        Request.from_json(text)


def test_lists_available_metrics_and_dimensions(layer):
    assert "avg_order_value" in layer.metrics()
    assert (
        {"region", "order_status"}
        < set(layer.dimensions("avg_order_value"))
        < set(layer.dimensions("items_sold"))
    )
