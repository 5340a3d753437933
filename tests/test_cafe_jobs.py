"""Tests for cafe job outputs and behavior on reruns, interruptions and missing data."""

from __future__ import annotations

import pytest
from martsmith.plans.cafe import loading, marts, refresh
from martsmith.sources import cafe
from tests.comparison import collect_sorted_rows, utc

RUN_AT = utc("2024-06-01T06:00")


def make_order(
    order_id: str,
    customer_id: str | None,
    order_time: str,
    batch_no: int = 1,
    total: str = "110",
) -> dict:
    fields = {
        "ordered_at": f"2019-08-31T{order_time}",
        "subtotal": "100",
        "tax_paid": "10",
        "order_total": total,
    }
    return {
        "id": order_id,
        "customer": customer_id,
        "store_id": "s",
        "batch_no": batch_no,
        **fields,
    }


@pytest.fixture
def raw(source):
    """Return synthetic raw tables: customer a has two orders (one corrected), b has none, and two rows are malformed."""
    return {
        cafe.CUSTOMERS: source(
            cafe.CUSTOMERS,
            {"id": "a", "name": ' Ada, "A" \\', "batch_no": 1},
            {"id": "b", "name": "", "batch_no": 2},
        ),
        cafe.ORDERS: source(
            cafe.ORDERS,
            make_order("o1", "a", "09:00:00.123456"),
            make_order("o2", "a", "10:00:00"),
            make_order("o2", "a", "08:00:00", batch_no=2, total="120"),
            make_order("o1", "a", "25:00:00", batch_no=2, total="n/a"),
            make_order("o3", None, "11:00:00", batch_no=2, total=""),
        ),
        cafe.ORDER_ITEMS: source(
            cafe.ORDER_ITEMS,
            {"id": "i1", "order_id": "o1", "sku": "FOD-1", "batch_no": 1},
            {"id": "i2", "order_id": "o1", "sku": "BEV-1", "batch_no": 1},
            {"id": "i3", "order_id": "o2", "sku": "BEV-1", "batch_no": 1},
        ),
        cafe.PRODUCTS: source(
            cafe.PRODUCTS,
            {
                "sku": "FOD-1",
                "type": "food",
                "price": "70",
                "description": "two\nlines",
            },
            {"sku": "BEV-1", "type": "beverage", "price": "ask staff"},
        ),
    }


@pytest.fixture
def exports(spark, raw, tmp_path) -> str:
    cafe.write_exports(spark, raw, str(tmp_path / "exports"))
    return str(tmp_path / "exports")


def test_empty_ids_load_as_null_to_match_csv_round_trip(source):
    raw = {
        name: source(name, make_order("", None, "09:00:00") | {"sku": ""})
        for name in cafe.TABLES
    }
    assert [df.first()[0] for df in loading.load(raw).values()] == [None] * 4


def test_unclosed_quote_is_reported_as_malformed_with_line_count(spark, tmp_path):
    # Intentionally malformed: the second record has an unclosed quote.
    lines = [f"o{n},c,2019-01-04T10:00:00,s,10,1,11,,1\n" for n in range(51)]
    lines[1] = lines[1].replace(",c,", ',"c,')
    (tmp_path / cafe.ORDERS).mkdir()
    header = "id,customer,ordered_at,store_id,subtotal,tax_paid,order_total,coupon_discount,batch_no\n"
    (tmp_path / cafe.ORDERS / "orders.csv").write_text(header + "".join(lines))
    raw = cafe.read_exports(spark, str(tmp_path), [cafe.ORDERS])[cafe.ORDERS]
    assert collect_sorted_rows(loading.find_malformed_orders(raw), "id", "reason") == [
        ("o1", "malformed record that spans 50 lines")
    ]


def test_food_and_drink_flags_and_order_numbers(raw):
    staged = marts.stage(loading.load(raw))
    mart = marts.orders_mart(
        staged[cafe.ORDERS], staged[cafe.ORDER_ITEMS], staged[cafe.PRODUCTS]
    )
    columns = (
        "order_id",
        "order_items_subtotal",
        "is_food_order",
        "is_drink_order",
        "customer_order_number",
    )
    assert collect_sorted_rows(mart, *columns) == [
        ("o1", 70, True, True, 2),
        ("o2", None, False, True, 1),
    ]
