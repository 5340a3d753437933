"""A retryable build that skips marts whose upstream source tests fail."""

from __future__ import annotations

from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from martsmith.operators import checks
from martsmith.operators.frames import create_literal_df
from martsmith.operators.joins import lookup
from martsmith.operators.suites import BUILT, PASS, SKIPPED, Audit
from martsmith.plans.mall.dimensions import PRODUCT_BUSINESS_KEY, deduplicate_products
from martsmith.plans.mall.facts import BY_ORDER
from martsmith.plans.quality import marts
from martsmith.session import map_concurrently
from martsmith.sources.mall import PAYMENT_STATUSES
from martsmith.sources.tables import Store

TableReader = Callable[[str], DataFrame]

# Source tables whose tests must pass before each mart is built.
MART_DEPENDENCIES = {
    marts.CUSTOMERS: {"mall_customers", "mall_orders", "mall_payments"},
    marts.ORDERS: {"mall_customers", "mall_orders", "mall_payments"},
    marts.PRODUCTS: {"mall_products", "mall_orders"},
}

ATTEMPTS_TABLE = "build_attempts"
_ATTEMPTS_SCHEMA = (
    "attempt int, node string, status string, failures bigint, row_count bigint"
)


def attempt_build(
    read_table: TableReader, output: Store, as_of: date, retry: bool = False
) -> None:
    """Test the sources, publish the marts whose sources passed, and append each node's result to the attempts table.

    With ``retry``, only the nodes that failed or were skipped in the last recorded attempt are run.
    """
    spark = output.spark
    attempts_table = output.table(ATTEMPTS_TABLE)
    audit = Audit(output)
    tests = _source_tests(read_table)
    last_attempt = attempts_table.note("attempt", 0)
    nodes_to_run = (
        _get_nodes_to_retry(attempts_table.read(), last_attempt)
        if retry
        else {*tests, *MART_DEPENDENCIES}
    )

    def run_source_test(name: str) -> tuple[str, str, int, int]:
        result = audit.store_failures(name, tests[name])
        return name, result.status, result.row_count, read_table(name).count()

    test_results = map_concurrently(
        spark, run_source_test, sorted(nodes_to_run & tests.keys())
    )
    failed_sources = {name for name, status, _, _ in test_results if status != PASS}

    def build_mart(name: str) -> tuple[str, str, None, int | None]:
        if MART_DEPENDENCIES[name] & failed_sources:
            return name, SKIPPED, None, None
        return (
            name,
            BUILT,
            None,
            marts.publish_mart(name, read_table, output, as_of).rows_written,
        )

    results = test_results + map_concurrently(
        spark, build_mart, sorted(nodes_to_run & MART_DEPENDENCIES.keys())
    )
    results_df = create_literal_df(
        spark, [(last_attempt + 1, *result) for result in results], _ATTEMPTS_SCHEMA
    )
    attempts_table.append(results_df.coalesce(1), attempt=last_attempt + 1)


def with_source_repairs(read_table: TableReader) -> TableReader:
    """Wrap a reader with the two repairs that need no manual review: deduplicating products and dropping orphaned orders."""

    def read_repaired(name: str) -> DataFrame:
        if name == "mall_products":
            return deduplicate_products(read_table(name)).drop("removed_count")
        if name == "mall_orders":
            return _orders_by_customer_presence(read_table, "left_semi")
        return read_table(name)

    return read_repaired


def _source_tests(read_table: TableReader) -> dict[str, DataFrame]:
    return {
        "mall_customers": checks.unique(read_table("mall_customers"), "email"),
        "mall_products": checks.find_duplicate_combinations(
            read_table("mall_products"), PRODUCT_BUSINESS_KEY
        ),
        "mall_orders": _orders_by_customer_presence(read_table, "left_anti"),
        "mall_payments": checks.accepted_values(
            read_table("mall_payments"), "payment_status", PAYMENT_STATUSES
        ),
    }


def _orders_by_customer_presence(read_table: TableReader, how: str) -> DataFrame:
    customer_ids = read_table("mall_customers").select("customer_id")
    return lookup(
        read_table("mall_orders"), customer_ids, "customer_id", how, salting=BY_ORDER
    )


def _get_nodes_to_retry(attempts: DataFrame, attempt: int) -> set[str]:
    failed_or_skipped = attempts.filter(
        (col("attempt") == attempt) & ~col("status").isin(PASS, BUILT)
    )
    return {row.node for row in failed_or_skipped.select("node").collect()}
