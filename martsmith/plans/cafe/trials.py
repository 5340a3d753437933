"""Validate a proposed change to the marts before release.

The candidate is built from production's loaded sources into a separate directory, tested, and diffed against
production column by column. Production is never modified.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from martsmith.operators import checks
from martsmith.operators.differences import compare_tables
from martsmith.operators.frames import union_with_label
from martsmith.operators.suites import Audit, Check
from martsmith.plans.cafe import marts
from martsmith.plans.cafe.builds import CUSTOMER_MART, ORDER_MART, replace_customer_mart
from martsmith.sources.cafe import ORDER_ITEMS, ORDERS, PRODUCTS, TABLES
from martsmith.sources.tables import Store

MART_KEYS = {ORDER_MART: "order_id", CUSTOMER_MART: "customer_id"}

# Builds the order mart from staged orders, order items and products, like ``marts.orders_mart``.
OrderModel = Callable[[DataFrame, DataFrame, DataFrame], DataFrame]


def build_marts(
    source: Store, output: Store, order_model: OrderModel = marts.orders_mart
) -> None:
    """Rebuild both marts in ``output`` from the loaded tables in ``source``."""
    staged = marts.stage({name: source.read(name) for name in TABLES})
    output.table(ORDER_MART).replace(
        order_model(staged[ORDERS], staged[ORDER_ITEMS], staged[PRODUCTS])
    )
    replace_customer_mart(output, staged)


def evaluate_candidate_model(
    production: Store, candidate: Store, order_model: OrderModel, run_at: datetime
) -> DataFrame:
    """Build and test the marts with a candidate order model; return a column-level diff against production.

    Test results and failing rows are logged to the candidate store. The diff runs even if tests fail.
    """
    build_marts(production, candidate, order_model)
    key_checks = [
        Check(name, key, checks.primary_key) for name, key in MART_KEYS.items()
    ]
    audit = Audit(candidate)
    results = audit.run(
        [*key_checks, Check(CUSTOMER_MART, "lifetime_spend", pretax_plus_tax)],
        candidate.read,
    )
    audit.log(results, run_at)
    diffs = {
        name: compare_tables(production.read(name), candidate.read(name), key)
        for name, key in MART_KEYS.items()
    }
    return union_with_label("table_name", diffs)


def pretax_plus_tax(customers: DataFrame, column: str) -> DataFrame:
    """Return customers whose ``column`` does not equal lifetime pretax spend plus tax paid."""
    return customers.filter(
        ~col(column).eqNullSafe(col("lifetime_spend_pretax") + col("lifetime_tax_paid"))
    )
