"""Customer, product and category dimensions: current state and SCD Type 2 history."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    bitwise_not,
    col,
    collect_list,
    lit,
    map_from_entries,
    max_by,
    size,
    struct,
)

from martsmith.operators.duplicates import keep_latest
from martsmith.operators.frames import alias_columns
from martsmith.operators.hierarchy import build_root_paths
from martsmith.operators.history import History
from martsmith.operators.joins import Salting, lookup
from martsmith.plans.mall.staging import (
    stage_addresses,
    stage_customers,
    stage_products,
    filter_valid,
)

CUSTOMER_HISTORY = History(key="customer_id", surrogate_key="customer_key")
PRODUCT_HISTORY = History(key="product_id", surrogate_key="product_key")

PRODUCT_BUSINESS_KEY = ("product_name", "category_id")

# Salt the category join to handle skew: one category may contain a large share of the products.
PRODUCT_SALTING = Salting("product_id")


def build_category_tree(categories: DataFrame) -> DataFrame:
    """Return categories connected to a root, with their dot-separated code path, depth, root and ``lineage`` of IDs."""
    paths = build_root_paths(
        categories, "category_id", "parent_category_id", label="category_code"
    )
    return paths.select(
        "category_id",
        *alias_columns(
            category_path="path", depth=size("lineage"), root_id=col("lineage")[0]
        ),
        "lineage",
    )


def with_category_paths(categories: DataFrame) -> DataFrame:
    """Add ``category_path``, ``depth`` and ``root_id``; all are null for categories not connected to a root."""
    return categories.join(
        build_category_tree(categories).drop("lineage"), "category_id", "left"
    )


def with_default_address(
    customers: DataFrame, addresses: DataFrame, per_extract: bool = False
) -> DataFrame:
    """Join staged customers to their staged default address, using the highest ``address_id`` if there are several.

    With ``per_extract``, the inputs contain multiple extracts and addresses are matched within each extract. The
    join key is still only ``customer_id``, so a downstream history build can reuse the partitioning.
    """
    keys = ["customer_id", "extracted_at"] if per_extract else ["customer_id"]
    address = struct(
        col("address_id").alias("default_address_id"),
        "prefecture",
        "city",
        "region",
        "full_address",
    )
    defaults = (
        addresses.filter("is_default")
        .groupBy(*keys)
        .agg(max_by(address, "address_id").alias("address"))
    )
    if per_extract:
        by_extract = map_from_entries(collect_list(struct("extracted_at", "address")))
        joined = customers.join(
            defaults.groupBy("customer_id").agg(by_extract.alias("addresses")),
            "customer_id",
            "left",
        )
        joined = joined.withColumn("address", col("addresses")[col("extracted_at")])
    else:
        joined = customers.join(defaults, "customer_id", "left")
    return joined.select("*", "address.*").select(
        *keys,
        "customer_name",
        "email",
        "phone",
        "registration_date",
        "customer_status",
        "customer_tenure_segment",
        "default_address_id",
        "prefecture",
        "city",
        "region",
        "full_address",
        col("default_address_id").isNotNull().alias("has_default_address"),
        "updated_at",
    )


def with_category(products: DataFrame, categories: DataFrame) -> DataFrame:
    """Enrich staged products with the category name, and the category path if ``categories`` includes it.

    Computing paths takes several passes, so jobs that don't need them pass the raw category table.
    """
    category_columns = [
        name
        for name in ("category_name", "category_path")
        if name in categories.columns
    ]
    category_lookup = categories.select(
        "category_id", *category_columns, lit(True).alias("has_category")
    )
    has_valid_references = (
        col("has_category").isNotNull() & col("supplier_name").isNotNull()
    )
    return lookup(
        products, category_lookup, "category_id", salting=PRODUCT_SALTING
    ).select(
        "product_id",
        "product_name",
        "product_code",
        "sku",
        "unit_price",
        "cost",
        "profit_margin",
        "price_tier",
        "product_status",
        "category_id",
        *category_columns,
        "supplier_id",
        "supplier_name",
        "supplier_status",
        "updated_at",
        has_valid_references.alias("has_valid_references"),
        "is_valid_record",
        "extracted_at",
    )


def build_customer_records(
    customers: DataFrame, addresses: DataFrame, as_of: date, per_extract: bool = False
) -> DataFrame:
    """Build the source records for the customer history: valid customers with their valid default address."""
    staged = filter_valid(stage_customers(customers, as_of))
    flattened = with_default_address(
        staged, filter_valid(stage_addresses(addresses)), per_extract
    )
    return flattened.drop("default_address_id")


def build_product_records(products: DataFrame, categories: DataFrame) -> DataFrame:
    """Build the source records for the product history: valid products with their price, category and supplier."""
    enriched = with_category(stage_products(products), categories)
    return filter_valid(enriched).drop("supplier_status", "has_valid_references")


def build_customer_history(
    customers: DataFrame, addresses: DataFrame, as_of: date
) -> DataFrame:
    """Rebuild the full customer history from all raw extracts, without a persisted history table."""
    return CUSTOMER_HISTORY.rebuild(
        build_customer_records(customers, addresses, as_of, per_extract=True),
        runs=customers,
    )


def build_product_history(products: DataFrame, categories: DataFrame) -> DataFrame:
    """Rebuild the full product history from all raw extracts, without a persisted history table."""
    return PRODUCT_HISTORY.rebuild(
        build_product_records(products, categories), runs=products
    )


def deduplicate_products(products: DataFrame) -> DataFrame:
    """Deduplicate raw products by name and category, keeping the latest update and breaking ties by lowest ID."""
    sort_key = struct("updated_at", bitwise_not("product_id"))
    deduplicated = keep_latest(
        products, PRODUCT_BUSINESS_KEY, sort_key, count_as="entries"
    )
    return deduplicated.withColumn("removed_count", col("entries") - 1).drop("entries")
