"""Staging: row-level cleaning, classification and validation of source tables. Invalid rows are flagged, not dropped."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    datediff,
    dayofmonth,
    lit,
    lower,
    month,
    quarter,
    struct,
    when,
    year,
)

from martsmith.functions.labels import (
    bucket_below,
    bucket_at_least,
    first_matching_label,
)
from martsmith.functions.numbers import percentage
from martsmith.functions.text import is_blank, is_full_match, trim_spaces
from martsmith.functions.times import day_of_week, full_years_between, subtract_years
from martsmith.operators.duplicates import keep_latest
from martsmith.operators.frames import alias_columns

# Japan's 47 prefectures by region, north to south, and the fallback label for unrecognized values.
REGIONS = {
    "北海道": ["北海道"],
    "東北": ["青森県", "岩手県", "宮城県", "秋田県", "山形県", "福島県"],
    "関東": ["茨城県", "栃木県", "群馬県", "埼玉県", "千葉県", "東京都", "神奈川県"],
    "中部": [
        "新潟県",
        "富山県",
        "石川県",
        "福井県",
        "山梨県",
        "長野県",
        "岐阜県",
        "静岡県",
        "愛知県",
    ],
    "関西": ["三重県", "滋賀県", "京都府", "大阪府", "兵庫県", "奈良県", "和歌山県"],
    "中国": ["鳥取県", "島根県", "岡山県", "広島県", "山口県"],
    "四国": ["徳島県", "香川県", "愛媛県", "高知県"],
    "九州・沖縄": [
        "福岡県",
        "佐賀県",
        "長崎県",
        "熊本県",
        "大分県",
        "宮崎県",
        "鹿児島県",
        "沖縄県",
    ],
}
OTHER_REGION = "その他"

POSTAL_CODE_PATTERN = r"\d{3}-?\d{4}"

# Exclusive upper bounds in yen.
PRICE_TIERS = {"low": 1_000, "medium": 5_000, "high": 20_000}
ORDER_SIZES = {"small": 3_000, "medium": 10_000, "large": 30_000}


def customer_age(as_of: date) -> Column:
    """Return a raw customer's age in whole years; zero or negative for a future birth date."""
    return full_years_between("birth_date", as_of)


def profit_margin() -> Column:
    """Return a raw product's margin as a percentage of its list price.

    A null cost is treated as zero (100% margin). A zero price with a positive cost gives -100%, and negative
    inputs give null.
    """
    price = col("unit_price")
    cost = coalesce("cost", lit(0))
    margin = when((price > 0) & (cost >= 0), percentage(price - cost, price))
    return margin.when((price == 0) & (cost > 0), -100).cast("decimal(15,2)")


def quantity_type() -> Column:
    """Classify an order line as ``single`` or ``multiple`` by quantity."""
    return when(col("quantity") > 1, "multiple").otherwise("single")


def stage_customers(customers: DataFrame, as_of: date) -> DataFrame:
    """Normalize names and emails, and add age and two tenure segments (30/365-day and 1/2-year cutoffs)."""

    def classify_tenure(
        new_since: date | Column, existing_since: date | Column
    ) -> Column:
        cutoffs = {"new": new_since, "existing": existing_since}
        return bucket_at_least(col("registration_date"), cutoffs, "long_term")

    return customers.select(
        "customer_id",
        *alias_columns(
            customer_name=trim_spaces("customer_name"),
            email=lower(trim_spaces("email")),
        ),
        "phone",
        "registration_date",
        *alias_columns(
            customer_status="status",
            customer_tenure_segment=classify_tenure(
                as_of - timedelta(days=30), as_of - timedelta(days=365)
            ),
            tenure_by_years=classify_tenure(
                subtract_years(as_of, 1), subtract_years(as_of, 2)
            ),
            age=customer_age(as_of),
        ),
        "updated_at",
        (~is_blank("customer_name") & col("email").contains("@")).alias(
            "is_valid_record"
        ),
        "extracted_at",
    )


def stage_addresses(addresses: DataFrame) -> DataFrame:
    """Add the full address, region and validation flags.

    ``is_valid_record`` requires a well-formed postal code, a street and a known prefecture; ``is_complete``
    only checks that no required field is blank.
    """
    prefecture = col("prefecture")
    region = first_matching_label(
        {name: prefecture.isin(prefectures) for name, prefectures in REGIONS.items()},
        OTHER_REGION,
    )
    address_line2 = coalesce("address_line2", lit(""))
    has_street = ~is_blank("address_line1")
    return addresses.withColumn("region", region).select(
        "address_id",
        "customer_id",
        "address_type",
        "postal_code",
        "prefecture",
        "city",
        "is_default",
        concat_ws(" ", prefecture, "city", "address_line1", address_line2).alias(
            "full_address"
        ),
        "region",
        *alias_columns(
            is_valid_record=is_full_match(col("postal_code"), POSTAL_CODE_PATTERN)
            & has_street
            & (col("region") != OTHER_REGION),
            is_complete=has_street
            & ~is_blank("postal_code")
            & ~is_blank(prefecture)
            & ~is_blank("city"),
        ),
        "extracted_at",
    )


def stage_categories(categories: DataFrame) -> DataFrame:
    """Flag categories with a blank name or code as invalid."""
    return categories.withColumn(
        "is_valid_record", ~is_blank("category_name") & ~is_blank("category_code")
    )


def stage_suppliers(products: DataFrame) -> DataFrame:
    """Deduplicate the supplier details denormalized onto products, keeping the latest record per supplier."""
    supplier_records = products.select(
        "supplier_id", "supplier_name", "supplier_status", "updated_at", "product_id"
    )
    suppliers = keep_latest(
        supplier_records,
        "supplier_id",
        struct("updated_at", "product_id"),
        "product_count",
    )
    return suppliers.drop("updated_at", "product_id").withColumn(
        "is_valid_record", ~is_blank("supplier_name")
    )


def stage_products(products: DataFrame) -> DataFrame:
    """Trim names and add margin and price tier. A valid product has a name and a positive price."""
    return products.select(
        "product_id",
        trim_spaces("product_name").alias("product_name"),
        "product_code",
        "sku",
        "unit_price",
        "cost",
        *alias_columns(
            profit_margin=profit_margin(),
            price_tier=bucket_below(col("unit_price"), PRICE_TIERS, "premium"),
            product_status="status",
        ),
        "category_id",
        "supplier_id",
        "supplier_name",
        "supplier_status",
        "updated_at",
        (~is_blank("product_name") & (col("unit_price") > 0)).alias("is_valid_record"),
        "extracted_at",
    )


def stage_orders(orders: DataFrame) -> DataFrame:
    """Add date parts and a size segment. A valid order has a positive total."""
    return orders.select(
        "order_id",
        "customer_id",
        "order_number",
        "order_date",
        "order_status",
        "subtotal",
        "tax_amount",
        "shipping_fee",
        "total_amount",
        *alias_columns(
            order_year=year("order_date"),
            order_month=month("order_date"),
            order_day=dayofmonth("order_date"),
            order_quarter=quarter("order_date"),
            order_day_of_week=day_of_week("order_date"),
            order_size_segment=bucket_below(
                col("total_amount"), ORDER_SIZES, "extra_large"
            ),
            is_valid_record=col("total_amount") > 0,
        ),
    )


def stage_order_items(items: DataFrame) -> DataFrame:
    """Flag lines with a positive quantity and price as valid, and check that the total equals quantity times price."""
    quantity = col("quantity")
    price = col("unit_price")
    return items.select(
        "order_item_id",
        "order_id",
        "product_id",
        "quantity",
        "unit_price",
        "line_total",
        *alias_columns(
            quantity_type=quantity_type(),
            is_valid_record=(quantity > 0) & (price > 0),
            has_exact_total=col("line_total") == quantity * price,
        ),
    )


def stage_payments(payments: DataFrame) -> DataFrame:
    """Add status flags. A payment is invalid if its amount is negative or it is completed without a date."""
    status = col("payment_status")
    is_completed_without_date = (status == "completed") & col("payment_date").isNull()
    is_cash = col("payment_method") == "cash_on_delivery"
    return payments.select(
        "payment_id",
        "order_id",
        "payment_method",
        "payment_status",
        "payment_amount",
        "payment_date",
        "transaction_id",
        *alias_columns(
            is_completed=status == "completed",
            is_failed=status == "failed",
            is_refunded=status == "refunded",
            payment_category=when(is_cash, "cash").otherwise("non_cash"),
            is_valid_record=(col("payment_amount") >= 0) & ~is_completed_without_date,
        ),
    )


def stage_shipments(shipments: DataFrame) -> DataFrame:
    """Add lead time and a delay flag, each null if a date it needs is missing.

    A shipment is invalid if it is marked delivered without a delivery date, or was delivered before it shipped.
    """
    status = col("shipment_status")
    delivery_date = col("actual_delivery_date")
    lead_time = datediff(delivery_date, "shipped_date")
    is_valid = when(delivery_date.isNull(), status != "delivered").otherwise(
        coalesce(lead_time, lit(0)) >= 0
    )
    return shipments.select(
        "shipment_id",
        "order_id",
        "tracking_number",
        "carrier",
        "shipment_status",
        "shipped_date",
        "estimated_delivery_date",
        "actual_delivery_date",
        *alias_columns(
            is_delivered=status == "delivered",
            is_returned=status == "returned",
            delivery_lead_time_days=lead_time,
            is_delayed=delivery_date > col("estimated_delivery_date"),
            is_valid_record=is_valid,
        ),
    )


def filter_valid(staged: DataFrame) -> DataFrame:
    """Return the valid rows of a staged table, without the validation flag."""
    return staged.filter("is_valid_record").drop("is_valid_record")
