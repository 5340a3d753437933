"""Generators for small source tables made up mostly of edge cases, with one hot key in every foreign key column.

All names, addresses and other values are synthetic, and many are intentionally invalid.
"""

from __future__ import annotations

import random
from collections.abc import Mapping, Sequence
from datetime import date, datetime, timedelta, timezone
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from martsmith.sources import cafe, mall

TODAY = date(2024, 12, 31)
NOW = datetime(2025, 1, 1, tzinfo=timezone.utc)
EXTRACT_TIMES = [NOW - timedelta(days=days) for days in (400, 275, 184, 92, 0)]

TEXTS = [
    "",
    " ",
    "　",
    " Ana ",
    "Ana",
    "ana",
    "\tAna",
    "Zoë",
    "ｚ",
    "😀",
    'a,"b"\\',
    "x\r\ny",
    "x\ry\n",
    "#",
]
EMAILS = [
    "a@b",
    " ÄB@Example.test ",
    "nobody",
    "x@SPAM.example",
    "y@spam.example ",
    "z@fake.example@q",
    "ｘ＠y",
]
PHONES = [
    None,
    "",
    "090-1234-5678",
    "03-1234-5678\n",
    "01234-1234-5678",
    "０3-1234-5678",
]
AMOUNTS = [
    "-5.00",
    "0",
    "0.01",
    "0.50",
    "999.99",
    "1000",
    "3000",
    "5000",
    "10000",
    "20000",
    "30000",
    "1000000.01",
]
ORDER_STATUSES = [*mall.ORDER_STATUSES, "delivered", "Delivered", "cancelled "]
CAFE_NUMBERS = ["100", "250", "350", "0", "-0", "-40", "007", "999999999"] * 6
CAFE_NUMBERS += [None, "", " 5", "5\n", "+5", "1.0", "1,000", "１２", "1234567890", "-"]
CAFE_BAD_TIMES = [
    None,
    "",
    "2019-02-29T10:00:00",
    "2019-01-15 10:00:00",
    "2019-01-15T24:00:00",
    "2019-01-15",
]
CAFE_BAD_TIMES += [
    "2019-01-15T10:00:60",
    "2019-01-15T10:00:00\n",
    "2019-01-15T10:00:00.1234567",
    "2019-1-5T10:00:00",
]
CAFE_BAD_TIMES += [
    "2019-01-15T10:00:00+0900",
    "2019-01-15T10:00:00z",
    "2019-01-15T10:00:00.",
    "0000-01-15T10:00:00",
]
SKUS = ["FOD-1", "FOD-2", "SET-1", "BEV-1", "BEV-2", "fod-1", "FOD", "-X"]


def write_tables(output_dir: Path, tables: Mapping[str, Sequence[dict]]) -> str:
    """Write all source tables as Parquet. Omitted tables are empty and omitted columns are null."""
    output_dir.mkdir(parents=True, exist_ok=True)
    for name, ddl in {**mall.SCHEMAS, **cafe.SCHEMAS}.items():
        schema = to_arrow_schema(StructType.fromDDL(ddl))
        pq.write_table(
            pa.Table.from_pylist(list(tables.get(name, [])), schema),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    """Generate the source tables deterministically from a seed."""
    rng = random.Random(seed)
    return {
        **_generate_mall_master_data(rng),
        **_generate_mall_transactions(rng),
        **_generate_cafe_tables(rng),
        **_generate_reorder_levels(rng),
    }


def _generate_reorder_levels(rng: random.Random) -> dict[str, list[dict]]:
    def make_reorder_level(product_id: int) -> dict:
        quantities = {
            name: rng.choice([-1, 0, 1, 5, 5, 2**31 - 1])
            for name in ("reorder_level", "reorder_quantity")
        }
        return {"product_id": product_id, "updated_at": NOW, **quantities}

    return {
        "mall_reorder_levels": [
            make_reorder_level(product_id)
            for product_id in rng.sample(range(1, 45), 36)
        ]
    }


def _random_amount(rng: random.Random, nullable: bool = False) -> Decimal | None:
    if nullable and rng.random() < 0.2:
        return None
    return (
        Decimal(rng.choice(AMOUNTS))
        if rng.random() < 0.5
        else Decimal(rng.randrange(1, 400_000)) / 100
    )


def _day(rng: random.Random, nullable: bool = False) -> date | None:
    if nullable and rng.random() < 0.25:
        return None
    boundary_days = [-1, 0, 30, 31, 60, 90, 180, 181, 365, 366, 367, 731, 732]
    return TODAY - timedelta(
        days=rng.choice(
            [rng.choice(boundary_days), rng.randrange(18), rng.randrange(420)]
        )
    )


def _random_timestamp(rng: random.Random) -> datetime:
    hours = rng.choice(
        [rng.randrange(-2, 50), rng.randrange(390), 24 * rng.randrange(420)]
    )
    return NOW - timedelta(
        hours=hours, microseconds=rng.choice([0, 1, -1, 123_456_789])
    )


def _random_foreign_key(rng: random.Random, num_keys: int) -> int:
    """Return a skewed foreign key: about a third reference ID 1, and a few reference nonexistent IDs."""
    return 1 if rng.random() < 1 / 3 else rng.randrange(1, num_keys + 3)


def _generate_extracts(
    rng: random.Random, key_col: str, num_keys: int, make_attributes
) -> list[dict]:
    """Generate snapshots in which keys are randomly missing and ``updated_at`` is unrelated to actual changes."""
    return [
        {
            key_col: record_id,
            "extracted_at": extracted_at,
            "created_at": _random_timestamp(rng),
            "updated_at": updated_at,
            **make_attributes(record_id),
        }
        for record_id in range(1, num_keys + 1)
        for extracted_at in EXTRACT_TIMES
        for updated_at in [
            rng.choice(
                [
                    EXTRACT_TIMES[0],
                    extracted_at,
                    extracted_at - timedelta(days=50),
                    extracted_at + timedelta(days=99),
                    _random_timestamp(rng),
                ]
            )
        ]
        if rng.random() < 0.8
    ]


def _generate_mall_master_data(rng: random.Random) -> dict[str, list[dict]]:
    def make_customer(customer_id: int) -> dict:
        return {
            "customer_name": rng.choice(TEXTS),
            "email": rng.choice(
                [
                    rng.choice(EMAILS),
                    "x" * 96 + "@a.bc",
                    *[f"person{customer_id}@mail.test"] * 3,
                ]
            ),
            "phone": rng.choice(PHONES),
            "registration_date": _day(rng),
            "status": rng.choice([*mall.CUSTOMER_STATUSES, "ACTIVE"]),
            "birth_date": rng.choice(
                [
                    None,
                    date(2000, 2, 29),
                    date(1990, 12, 31),
                    date(1873, 1, 1),
                    date(2025, 12, 30),
                    date(2027, 6, 1),
                ]
            ),
        }

    def make_address(_: int) -> dict:
        return {
            "customer_id": _random_foreign_key(rng, 30),
            "address_type": "both",
            "postal_code": rng.choice(
                ["123-4567"] * 6 + ["1234567", "123-4567\n", "１23-4567", " "]
            ),
            "prefecture": rng.choice(
                ["東京都", "大阪府", "沖縄県", "北海道"] * 3 + ["東京都 ", ""]
            ),
            "city": rng.choice(TEXTS),
            "address_line1": rng.choice(TEXTS),
            "address_line2": rng.choice([None, *TEXTS[:5]]),
            "is_default": rng.random() < 0.7,
        }

    def make_product(product_id: int) -> dict:
        return {
            "product_name": rng.choice(TEXTS),
            "product_code": f"P{rng.choice([product_id] * 9 + [1])}",
            "sku": f"S{rng.choice([product_id] * 9 + [2])}",
            "category_id": _random_foreign_key(rng, 40),
            "supplier_id": _random_foreign_key(rng, 4),
            "supplier_name": rng.choice([None, " ", "Supplier"]),
            "supplier_status": rng.choice([None, "active"]),
            "unit_price": _random_amount(rng),
            "cost": _random_amount(rng, nullable=True),
            "stock_quantity": rng.choice([-1, 0, 5]),
            "quantity_reserved": rng.choice([-1, 0, 5, 6]),
            "status": rng.choice(["active", "inactive", "Active"]),
        }

    # A 20-level chain whose parents have higher IDs, a cycle with a child, a self-loop, an orphan and a second tree.
    parents = {child: child + 1 for child in range(1, 20)} | {
        20: None,
        21: 22,
        22: 21,
        23: 22,
        24: 24,
        25: 99,
    }
    parents |= {26: 25, 27: None} | {
        child: rng.choice([5, 12, 27, child - 1]) for child in range(28, 41)
    }
    categories = [
        {
            "category_id": category_id,
            "category_name": rng.choice(TEXTS),
            "category_code": rng.choice([f"c{category_id}"] * 5 + ["", "a.b"]),
            "parent_category_id": parent_id,
            "is_active": rng.random() < 0.8,
            "created_at": NOW,
            "updated_at": NOW,
        }
        for category_id, parent_id in parents.items()
    ]
    return {
        "mall_customers": _generate_extracts(rng, "customer_id", 30, make_customer),
        "mall_addresses": _generate_extracts(rng, "address_id", 70, make_address),
        "mall_products": _generate_extracts(rng, "product_id", 40, make_product),
        "mall_categories": categories,
    }


def _generate_mall_transactions(rng: random.Random) -> dict[str, list[dict]]:
    def add_timestamps(row: dict) -> dict:
        return {
            **row,
            "created_at": _random_timestamp(rng),
            "updated_at": _random_timestamp(rng),
        }

    def perturb_amount(amount: Decimal) -> Decimal:
        return amount + Decimal(
            rng.choice(["0"] * 6 + ["0.01", "-0.01", "0.02", "-1", "1.01"])
        )

    boundary_dates = [
        date(2019, 12, 31),
        date(2020, 1, 1),
        date(2030, 12, 30),
        date(2030, 12, 31),
    ]
    order_totals = {
        order_id: _random_amount(rng) for order_id in [*range(1, 301), 1_234_567]
    }
    orders = [
        {
            "order_id": order_id,
            "customer_id": _random_foreign_key(rng, 30),
            "order_number": rng.choice(
                [f"ORD-{order_id}"] * 8 + ["PENDING-1", "pending-2"]
            ),
            "order_date": (
                rng.choice(boundary_dates) if rng.random() < 0.05 else _day(rng)
            ),
            "order_status": rng.choice(ORDER_STATUSES),
            "subtotal": perturb_amount(total),
            "tax_amount": rng.choice([None, Decimal(0), Decimal(0), Decimal(-1)]),
            "shipping_fee": rng.choice([None, Decimal(0), Decimal(0), Decimal(550)]),
            "total_amount": total,
            "shipping_address_id": rng.choice([None, _random_foreign_key(rng, 70)]),
            "billing_address_id": rng.choice([None, rng.randrange(1, 72)]),
        }
        for order_id, total in order_totals.items()
    ]
    items = [
        {
            "order_item_id": item_id,
            "order_id": _random_foreign_key(rng, 300),
            "product_id": _random_foreign_key(rng, 32),
            "quantity": (quantity := rng.choice([1, 1, 2, 3, 4, 100, 101, 0, -1])),
            "unit_price": (price := _random_amount(rng)),
            "line_total": perturb_amount(quantity * price),
        }
        for item_id in range(600)
    ]
    payments = [
        {
            "payment_id": payment_id,
            "order_id": (payment_order_id := _random_foreign_key(rng, 300)),
            "payment_method": rng.choice(
                [None, "credit_card", "cash_on_delivery", "Wallet"]
            ),
            "payment_status": rng.choice(
                [*mall.PAYMENT_STATUSES, "completed", "completed", "COMPLETED"]
            ),
            "payment_amount": rng.choice(
                [perturb_amount(order_totals.get(payment_order_id, Decimal(1)))] * 3
                + [_random_amount(rng)]
            ),
            "payment_date": rng.choice([_day(rng, nullable=True), TODAY]),
            "transaction_id": rng.choice([None, "", f"t{payment_id}"]),
        }
        for payment_id in range(400)
    ]
    shipments = [
        {
            "shipment_id": shipment_id,
            "order_id": _random_foreign_key(rng, 300),
            "shipment_status": rng.choice(
                ["preparing", "delivered", "delivered", "returned", "Returned"]
            ),
            **{
                f"{milestone}_date": _day(rng, True)
                for milestone in ("shipped", "estimated_delivery", "actual_delivery")
            },
        }
        for shipment_id in range(400)
    ]
    tables = {
        "mall_orders": orders,
        "mall_order_items": items,
        "mall_payments": payments,
        "mall_shipments": shipments,
    }
    return {
        name: [add_timestamps(row) for row in rows] for name, rows in tables.items()
    }


def _generate_cafe_tables(rng: random.Random) -> dict[str, list[dict]]:
    batch_numbers = [1, 2, 3, 6]

    def generate_batched_rows(
        prefix: str, num_keys: int, fraction: float, make_attributes
    ) -> list[dict]:
        rows = [
            {
                "id": f"{prefix}{record_id}",
                "batch_no": batch_no,
                **make_attributes(batch_no),
            }
            for batch_no in batch_numbers
            for record_id in range(1, num_keys + 1)
            if rng.random() < fraction
        ]
        return rows + rng.choices(rows, k=len(rows) // 5)

    def make_timestamp(batch_no: int) -> str | None:
        if rng.random() < 0.12:
            return rng.choice(CAFE_BAD_TIMES)
        dates = [
            "2018-12-31",
            "2019-01-01",
            "2019-01-15",
            "2019-01-16",
            "2019-01-31",
            "2019-02-01",
        ]
        time_of_day = rng.choice(["00:00:00", "12:00:00", "23:59:59"]) + rng.choice(
            ["", "", ".5", ".999999"]
        )
        utc_offset = rng.choice(["", "", "Z", "+09:00", "-00:30"])
        return f"{rng.choice(dates[: batch_numbers.index(batch_no) + 3][-3:])}T{time_of_day}{utc_offset}"

    def make_foreign_key(prefix: str, num_keys: int) -> str | None:
        return rng.choice(
            [None, "", *[f"{prefix}{_random_foreign_key(rng, num_keys)}"] * 14]
        )

    def make_order(batch_no: int) -> dict:
        amount_cols = ("subtotal", "tax_paid", "order_total", "coupon_discount")
        amounts = {name: rng.choice(CAFE_NUMBERS) for name in amount_cols}
        store_id = rng.choice([None, *TEXTS])
        return {
            "customer": make_foreign_key("c", 25),
            "ordered_at": make_timestamp(batch_no),
            "store_id": store_id,
            **amounts,
        }

    def make_customer(_: int) -> dict:
        return {
            "name": rng.choice([None, *TEXTS, *["Bo"] * 20]),
            "gdpr_deleted": rng.choice([None, False, True]),
        }

    def make_order_item(_: int) -> dict:
        return {
            "order_id": make_foreign_key("o", 150),
            "sku": rng.choice([None, "", "BEV-9", *SKUS]),
        }

    product_types = [None, "", "Food", "food", "food", "beverage", "beverage"]
    products = [
        {
            "sku": sku,
            "type": rng.choice(product_types),
            "price": rng.choice(CAFE_NUMBERS[40:]),
            "name": rng.choice(TEXTS),
        }
        for sku in SKUS
    ]
    return {
        cafe.CUSTOMERS: generate_batched_rows("c", 25, 0.6, make_customer),
        cafe.ORDERS: generate_batched_rows("o", 150, 0.35, make_order),
        cafe.ORDER_ITEMS: generate_batched_rows("i", 250, 0.3, make_order_item),
        cafe.PRODUCTS: products + products[:2],
    }
