"""Schemas and readers for the online mall's database, exported as one Parquet table per source table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

SCHEMAS = {
    "mall_customers": """
        customer_id bigint, extracted_at timestamp, customer_name string, email string, phone string,
        registration_date date, status string, birth_date date, created_at timestamp, updated_at timestamp,
        external_id string""",
    "mall_addresses": """
        address_id bigint, extracted_at timestamp, customer_id bigint, address_type string,
        postal_code string, prefecture string, city string, address_line1 string, address_line2 string,
        is_default boolean, created_at timestamp, updated_at timestamp""",
    "mall_categories": """
        category_id bigint, category_name string, category_code string, parent_category_id bigint,
        description string, is_active boolean, created_at timestamp, updated_at timestamp""",
    "mall_products": """
        product_id bigint, extracted_at timestamp, product_name string, product_code string, sku string,
        category_id bigint, supplier_id bigint, supplier_name string, supplier_status string,
        unit_price decimal(10,2), cost decimal(10,2), stock_quantity int, quantity_reserved int,
        status string, description string, specifications string, created_at timestamp,
        updated_at timestamp""",
    "mall_reorder_levels": "product_id bigint, reorder_level int, reorder_quantity int, updated_at timestamp",
    "mall_orders": """
        order_id bigint, customer_id bigint, order_number string, order_date date, order_status string,
        subtotal decimal(12,2), tax_amount decimal(10,2), shipping_fee decimal(8,2),
        total_amount decimal(12,2), shipping_address_id bigint, billing_address_id bigint,
        created_at timestamp, updated_at timestamp, order_metadata string""",
    "mall_order_items": """
        order_item_id bigint, order_id bigint, product_id bigint, quantity int, unit_price decimal(10,2),
        line_total decimal(12,2), created_at timestamp, item_metadata string""",
    "mall_payments": """
        payment_id bigint, order_id bigint, payment_method string, payment_status string,
        payment_amount decimal(12,2), payment_date date, transaction_id string, gateway_response string,
        created_at timestamp, updated_at timestamp""",
    "mall_shipments": """
        shipment_id bigint, order_id bigint, tracking_number string, carrier string, shipment_status string,
        shipped_date date, estimated_delivery_date date, actual_delivery_date date, created_at timestamp,
        updated_at timestamp, tracking_details string""",
}

# These tables arrive as repeated full snapshots, identified by ``extracted_at``.
EXTRACTED_TABLES = ("mall_customers", "mall_addresses", "mall_products")

# Accepted values for the codes written by the mall's application.
CUSTOMER_STATUSES = ("active", "inactive", "suspended")
ORDER_STATUSES = (
    "pending",
    "processing",
    "shipped",
    "delivered",
    "cancelled",
    "refunded",
)
PAYMENT_STATUSES = ("pending", "completed", "failed", "refunded")
PAYMENT_METHODS = ("credit_card", "bank_transfer", "cash_on_delivery", "digital_wallet")


def get_latest_extract(extracts: DataFrame) -> DataFrame:
    """Return the rows of the latest extract. Spark pushes the scalar subquery result down into the scan."""
    return extracts.filter(
        col("extracted_at") == extracts.agg(F.max("extracted_at")).scalar()
    )


class Mall:
    """Reader for the mall tables in ``folder``. Each property returns a table's current state.

    A table's files are listed once, on first access, so all models in a build read the same files.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = str(folder)
        self._opened: dict[str, DataFrame] = {}

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def delivered_schema(self, name: str) -> StructType:
        """Return the actual schema of a table's files, which may differ from the declared schema."""
        return self.spark.read.parquet(self.path(name)).schema

    def all_rows(self, name: str) -> DataFrame:
        """Return all rows of a table, including older extracts."""
        if name not in self._opened:
            self._opened.setdefault(
                name, self.spark.read.schema(SCHEMAS[name]).parquet(self.path(name))
            )
        return self._opened[name]

    def current(self, name: str) -> DataFrame:
        """Return a table's current state: the latest extract for snapshot tables, otherwise all rows."""
        df = self.all_rows(name)
        return get_latest_extract(df) if name in EXTRACTED_TABLES else df

    @property
    def customers(self) -> DataFrame:
        return self.current("mall_customers")

    @property
    def addresses(self) -> DataFrame:
        return self.current("mall_addresses")

    @property
    def categories(self) -> DataFrame:
        return self.current("mall_categories")

    @property
    def products(self) -> DataFrame:
        return self.current("mall_products")

    @property
    def reorder_levels(self) -> DataFrame:
        return self.current("mall_reorder_levels")

    @property
    def orders(self) -> DataFrame:
        return self.current("mall_orders")

    @property
    def order_items(self) -> DataFrame:
        return self.current("mall_order_items")

    @property
    def payments(self) -> DataFrame:
        return self.current("mall_payments")

    @property
    def shipments(self) -> DataFrame:
        return self.current("mall_shipments")
