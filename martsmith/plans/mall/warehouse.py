"""End-to-end warehouse build: history tables and the date dimension, then facts, marts and data quality tests."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from datetime import date, datetime
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit

from martsmith.functions.numbers import MONEY_TOTAL_TYPE, money_sum
from martsmith.operators import checks
from martsmith.operators.frames import create_literal_df, alias_columns, union_all
from martsmith.operators.history import extract_of, get_extract_times, read_history
from martsmith.operators.suites import (
    CHECK,
    FAIL,
    PASS,
    WARN,
    Audit,
    Check,
    Outcome,
    raise_on_failed_checks,
)
from martsmith.plans.clock import end_of_day
from martsmith.plans.mall import dimensions, facts, marketing, operations, sales
from martsmith.plans.mall.dates import build_date_dimension
from martsmith.session import map_concurrently, run_concurrently
from martsmith.sources.formats import COMPACT_PARQUET
from martsmith.sources.mall import Mall
from martsmith.sources.scratch import materialize, releasing_scratch
from martsmith.sources.tables import Store

CUSTOMERS = "mall_customer_history"
PRODUCTS = "mall_product_history"
DATES = "mall_date_dimension"
ORDERS = "mall_order_fact"
LINES = "mall_order_item_fact"


class TableSpec(NamedTuple):
    """A table's primary key and optional amount column for reconciliation."""

    key: str
    amount: str | None = None


class NullTestResult(NamedTuple):
    """The result of a not-null test on one required column."""

    table: str
    column: str
    row_count: int
    failures: int

    @property
    def status(self) -> str:
        return FAIL if self.failures else PASS


TABLES = {
    CUSTOMERS: TableSpec("customer_key"),
    PRODUCTS: TableSpec("product_key"),
    DATES: TableSpec("date_key"),
    ORDERS: TableSpec("order_id", "total_amount"),
    LINES: TableSpec("order_item_id", "line_total"),
    "mall_sales_wide": TableSpec("order_item_id", "line_total"),
    "mall_daily_sales": TableSpec("date_key", "total_sales"),
    "mall_product_performance": TableSpec("product_id", "total_sales"),
    "mall_customer_segments": TableSpec("customer_id", "total_spent"),
    "mall_order_processing": TableSpec("order_id", "total_amount"),
}

# Tables that grow with order volume are partitioned by order month.
MONTH_PARTITIONED_TABLES = (ORDERS, LINES, "mall_sales_wide", "mall_order_processing")

# Columns that must not be null in any table that has them. An order may predate the earliest dimension version,
# so surrogate keys are nullable in the fact tables.
SURROGATE_KEYS = ("customer_key", "product_key")
REQUIRED_COLUMNS = (
    "customer_id",
    "product_id",
    "order_id",
    "order_date",
    "date_key",
    "valid_from",
    "valid_to",
)
REQUIRED_FACT_COLUMNS = {
    ORDERS: (),
    LINES: ("order_item_id", "quantity", "unit_price", "line_total"),
}

# Each entry is (child table, foreign key column, parent table).
FOREIGN_KEYS = [
    (ORDERS, "customer_key", CUSTOMERS),
    (ORDERS, "order_date", DATES),
    (LINES, "order_id", ORDERS),
    (LINES, "customer_key", CUSTOMERS),
    (LINES, "product_key", PRODUCTS),
    (LINES, "order_date", DATES),
]


def snapshot_customers(
    mall: Mall, warehouse: Store, as_of: date, extracted_at: datetime | None = None
) -> None:
    """Apply the given customer extract to the history table, or all unprocessed extracts by default."""
    customers = mall.all_rows("mall_customers")
    addresses = mall.all_rows("mall_addresses")

    def build_records(extract_time: datetime) -> DataFrame:
        return dimensions.build_customer_records(
            extract_of(customers, extract_time),
            extract_of(addresses, extract_time),
            as_of,
        )

    extract_times = get_extract_times(customers, only=extracted_at)
    dimensions.CUSTOMER_HISTORY.record(
        warehouse.table(CUSTOMERS), build_records, extract_times
    )


def snapshot_products(
    mall: Mall, warehouse: Store, extracted_at: datetime | None = None
) -> None:
    """Apply the given product extract to the history table, or all unprocessed extracts by default."""
    products = mall.all_rows("mall_products")
    # Materialize the categories so Spark knows they are small enough to broadcast; otherwise it shuffles every extract.
    records = dimensions.build_product_records(
        products, materialize(dimensions.with_category_paths(mall.categories))
    )
    extract_times = get_extract_times(products, only=extracted_at)
    dimensions.PRODUCT_HISTORY.record(warehouse.table(PRODUCTS), records, extract_times)


@releasing_scratch()
def build_warehouse(
    spark: SparkSession, input_dir: str, output_dir: str, as_of: date
) -> DataFrame:
    """Build and test all tables; return each one's row count and reconciliation amount.

    Each table's commit metadata identifies its build. A build is complete once its test results are logged, so
    rerunning an interrupted job resumes that build and skips its finished tables, while rerunning after
    a complete build starts a new one. A failed test raises ``ChecksFailed`` after it has been logged.
    """
    mall = Mall(spark, input_dir)
    warehouse = Store(spark, output_dir)
    audit = Audit(warehouse)
    run_concurrently(
        spark,
        lambda: snapshot_customers(mall, warehouse, as_of),
        lambda: snapshot_products(mall, warehouse),
    )
    build_metadata = {
        "follows": audit.latest_invocation(),
        "input": mall.folder,
        "as_of": as_of.isoformat(),
        "histories": [
            warehouse.table(name).find().snapshot_id for name in (CUSTOMERS, PRODUCTS)
        ],
    }

    customers, products = (
        read_history(warehouse.table(name)) for name in (CUSTOMERS, PRODUCTS)
    )
    booked_orders = facts.get_booked_orders(mall.orders)
    order_slices = facts.compute_order_slices(booked_orders)
    core_models = {
        DATES: lambda: build_date_dimension(spark),
        ORDERS: lambda: facts.order_fact(
            booked_orders,
            mall.order_items,
            mall.payments,
            mall.shipments,
            customers,
            order_slices,
        ),
    }
    _write_pending_models(warehouse, core_models, build_metadata)

    orders = warehouse.read(ORDERS)
    line_slices = facts.compute_line_slices(orders)
    line_fact = {
        LINES: lambda: facts.order_item_fact(
            orders, mall.order_items, customers, products, line_slices
        )
    }
    _write_pending_models(warehouse, line_fact, build_metadata)

    lines = warehouse.read(LINES)
    marts = {
        "mall_sales_wide": lambda: sales.sales_wide(
            orders, lines, customers, products, line_slices
        ),
        "mall_daily_sales": lambda: sales.daily_sales(orders, lines),
        "mall_product_performance": lambda: sales.product_performance(
            lines, products, as_of
        ),
        "mall_customer_segments": lambda: marketing.customer_segments(
            orders, lines, customers, as_of, stored=True
        ),
        "mall_order_processing": lambda: operations.order_processing(
            orders, customers, slices=order_slices
        ),
    }
    _write_pending_models(warehouse, marts, build_metadata)

    test_results = _test_warehouse(warehouse, audit)
    audit.log(test_results, end_of_day(as_of))
    raise_on_failed_checks(test_results)
    return build_reconciliation_report(warehouse)


def build_reconciliation_report(warehouse: Store) -> DataFrame:
    """Return each table's row count and total amount, for reconciling the marts against the fact tables."""

    def compute_totals(name: str, amount_column: str | None) -> DataFrame:
        total = (
            coalesce(money_sum(amount_column), lit(0)) if amount_column else lit(None)
        )
        columns = alias_columns(
            table_name=lit(name),
            row_count=F.count("*"),
            amount=total.cast(MONEY_TOTAL_TYPE),
        )
        return warehouse.read(name).agg(*columns)

    return union_all(compute_totals(name, spec.amount) for name, spec in TABLES.items())


def run_null_tests(
    spark: SparkSession, read_table: Callable[[str], DataFrame]
) -> list[NullTestResult]:
    """Count nulls in the required columns of the tables returned by ``read_table``, scanning each table once."""

    def count_nulls(name: str) -> list[NullTestResult]:
        df = read_table(name)
        required_columns = [
            c
            for c in (
                *REQUIRED_COLUMNS,
                *REQUIRED_FACT_COLUMNS.get(name, SURROGATE_KEYS),
            )
            if c in df.columns
        ]
        row_count, *non_null_counts = df.agg(
            F.count("*"), *map(F.count, required_columns)
        ).first()
        return [
            NullTestResult(name, column, row_count, row_count - count)
            for column, count in zip(required_columns, non_null_counts)
        ]

    return [
        result
        for table_results in map_concurrently(spark, count_nulls, TABLES)
        for result in table_results
    ]


def build_null_report(
    spark: SparkSession, read_table: Callable[[str], DataFrame]
) -> DataFrame:
    """Return one row per required column with its null count, its status, and whether all null tests passed."""
    results = run_null_tests(spark, read_table)
    rows = [
        (*result, result.status, not any(other.failures for other in results))
        for result in results
    ]
    schema = "table_name string, column_name string, row_count bigint, failures bigint, status string"
    return create_literal_df(spark, rows, f"{schema}, build_passed boolean")


def _write_pending_models(
    warehouse: Store,
    models: Mapping[str, Callable[[], DataFrame]],
    build_metadata: dict[str, Any],
) -> None:
    compact_store = Store(warehouse.spark, warehouse.path, COMPACT_PARQUET)

    def write_model(name: str) -> None:
        compact_store.table(
            name, facts.ORDER_MONTH if name in MONTH_PARTITIONED_TABLES else None
        ).replace(models[name](), build=build_metadata)

    map_concurrently(
        warehouse.spark,
        write_model,
        [
            name
            for name in models
            if warehouse.table(name).note("build") != build_metadata
        ],
    )


def _test_warehouse(warehouse: Store, audit: Audit) -> list[Outcome]:
    suite = [
        *(Check(name, spec.key, checks.primary_key) for name, spec in TABLES.items()),
        *(
            Check(
                name,
                column,
                checks.relationship,
                {"to": warehouse.read(parent), "field": TABLES[parent].key},
            )
            for name, column, parent in FOREIGN_KEYS
        ),
        Check(ORDERS, "total_amount", checks.not_negative),
        Check(LINES, "line_total", checks.not_negative, severity=WARN),
        Check(
            ORDERS,
            "subtotal",
            checks.agrees_with,
            {"other": "items_total"},
            "item_count > 0",
            WARN,
        ),
    ]
    null_test_results = [
        Outcome(
            f"not_null_{result.table}_{result.column}",
            CHECK,
            result.status,
            result.failures,
            *result[:2],
            "not_null",
        )
        for result in run_null_tests(warehouse.spark, warehouse.read)
    ]
    return audit.run(suite, warehouse.read) + null_test_results
