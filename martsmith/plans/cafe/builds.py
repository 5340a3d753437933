"""One-off builds of the cafe marts from a directory of CSV exports."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from martsmith.operators import checks
from martsmith.operators.schemas import ModelContract
from martsmith.operators.suites import Audit, Check
from martsmith.plans.cafe import marts
from martsmith.plans.cafe.data_tests import run_data_tests
from martsmith.plans.cafe.loading import load
from martsmith.session import run_concurrently
from martsmith.sources.cafe import (
    CUSTOMERS,
    ORDER_ITEMS,
    ORDERS,
    PRODUCTS,
    CafeTables,
    read_exports,
)
from martsmith.sources.scratch import releasing_scratch
from martsmith.sources.tables import Commit, Store

ORDER_MART = "orders"
CUSTOMER_MART = "customers"
TEST_RESULTS = "data_test_results"
STARTER_SOURCES = (CUSTOMERS, ORDERS, ORDER_ITEMS)


def build_starter(spark: SparkSession, input_dir: str, output_dir: str) -> DataFrame:
    """Overwrite each starter mart only if its primary key is unique and non-null; return the customer mart."""
    staged = marts.stage(load(read_exports(spark, input_dir, STARTER_SOURCES)))
    staged = {**staged, ORDERS: marts.convert_cents_to_units(staged[ORDERS])}
    _register_staging_views(staged)

    output = Store(spark, output_dir)
    orders = marts.build_starter_orders(staged[ORDERS], staged[ORDER_ITEMS])
    ModelContract("order_id").publish(output.table(ORDER_MART), orders)
    customers = marts.build_starter_customers(
        staged[CUSTOMERS], output.read(ORDER_MART)
    )
    ModelContract("customer_id").publish(output.table(CUSTOMER_MART), customers)
    return output.read(CUSTOMER_MART)


def build_tested(
    spark: SparkSession, input_dir: str, output_dir: str, run_at: datetime
) -> DataFrame:
    """Overwrite both tested marts and return the customer mart.

    Source test results are stored as a table, and mart test results go to the result log. Test failures do not
    block the build: the exports have known data quality issues, which the load step already handles.
    """
    raw = read_exports(spark, input_dir)
    output = Store(spark, output_dir)
    staged = marts.stage(load(raw))
    _register_staging_views(staged)

    def build_marts() -> None:
        replace_order_mart(output, staged)
        replace_customer_mart(output, staged)

    run_concurrently(
        spark,
        build_marts,
        lambda: output.table(TEST_RESULTS).replace(run_data_tests(raw)),
    )
    suite = [
        Check(ORDER_MART, "order_id", checks.primary_key),
        Check(CUSTOMER_MART, "customer_id", checks.primary_key),
        Check(
            CUSTOMER_MART,
            "customer_type",
            checks.accepted_values,
            {"values": marts.CUSTOMER_TYPES},
        ),
    ]
    audit = Audit(output)
    audit.log(audit.run(suite, output.read), run_at)
    return output.read(CUSTOMER_MART)


@releasing_scratch()
def replace_order_mart(output: Store, staged: CafeTables) -> Commit:
    """Publish the tested order mart."""
    return output.table(ORDER_MART).replace(
        marts.orders_mart(staged[ORDERS], staged[ORDER_ITEMS], staged[PRODUCTS])
    )


def replace_customer_mart(
    output: Store, staged: CafeTables, **metadata: object
) -> Commit:
    """Publish the tested customer mart, recording its source order mart snapshot in the commit metadata."""
    order_mart = output.table(ORDER_MART)
    source_commit = order_mart.find()
    customers = marts.build_customer_mart(
        staged[CUSTOMERS], order_mart.read(source_commit)
    )
    return output.table(CUSTOMER_MART).replace(
        customers, order_mart=source_commit.snapshot_id, **metadata
    )


def read_marts(
    output: Store, commit: Commit | None = None
) -> tuple[DataFrame, DataFrame]:
    """Read the order and customer marts for a customer mart commit, defaulting to the latest.

    The two snapshots are always consistent, even while a newer build has published only its order mart.
    """
    orders = output.table(ORDER_MART)
    customers = output.table(CUSTOMER_MART)
    commit = commit or customers.find()
    return orders.read(orders.find(commit.notes["order_mart"])), customers.read(commit)


def _register_staging_views(staged: CafeTables) -> None:
    """Register the staging models as temporary views, such as ``stg_cafe_orders``."""
    for name, df in staged.items():
        df.createOrReplaceTempView(f"stg_{name}")
