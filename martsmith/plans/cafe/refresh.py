"""Refresh and test the marts, either on a schedule or once every source has new data.

An external scheduler calls these tasks. All state lives in the commits of the landing tables and the marts,
so any task can be rerun after a restart.
"""

from __future__ import annotations

import logging
from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit

from martsmith.errors import MartsmithError
from martsmith.operators.frames import alias_columns, union_all
from martsmith.operators.freshness import AGEING, STALE, FreshnessThresholds
from martsmith.plans.cafe import builds, marts
from martsmith.plans.cafe.data_tests import run_data_tests
from martsmith.plans.cafe.ingest import write_landing_tables
from martsmith.plans.cafe.loading import load
from martsmith.session import run_concurrently
from martsmith.sources.cafe import (
    CUSTOMERS,
    ORDER_ITEMS,
    ORDERS,
    PRODUCTS,
    TABLES,
    CafeTables,
)
from martsmith.sources.formats import CSV
from martsmith.sources.tables import Commit, Store

log = logging.getLogger(__name__)

TRANSACTIONS = (ORDERS, ORDER_ITEMS)
MASTER_DATA = (CUSTOMERS, PRODUCTS)
LOAD_FRESHNESS = FreshnessThresholds(warn_after=24, error_after=48)


class StaleSource(MartsmithError):
    """Raised when a source's last load is older than the freshness error threshold."""


@dataclass(frozen=True)
class RefreshResult:
    """Result of a refresh: the customer mart commit identifying the ``build``, and each retried step's error."""

    build: Commit
    retried: dict[str, str]


def refresh(
    raw: CafeTables,
    output: Store,
    run_at: datetime,
    on_step: Callable[[str], None] = lambda step: None,
) -> RefreshResult:
    """Run a scheduled refresh: land the sources, check freshness, overwrite both marts and write test results.

    A failed step is logged and retried once, without rerunning earlier steps. ``on_step`` is called with
    the step name before each attempt, for heartbeats and fault injection.
    """
    retried: dict[str, str] = {}

    def run_with_retry(name: str, step: Callable[[], Commit | None]) -> Commit | None:
        try:
            on_step(name)
            return step()
        except Exception as error:
            if name in retried:
                raise
            log.warning("step %r failed and is retried once: %r", name, error)
            retried[name] = repr(error)
        return run_with_retry(name, step)

    run_with_retry(
        "land sources",
        lambda: write_landing_tables(_get_landing_store(output), raw, run_at),
    )
    run_with_retry("check freshness", lambda: check_load_freshness(output, run_at))
    landing_tables = _read_landing_tables(output)
    staged = marts.stage(load(landing_tables))

    def replace_marts() -> Commit:
        run_with_retry("order mart", lambda: builds.replace_order_mart(output, staged))
        return run_with_retry(
            "customer mart", lambda: builds.replace_customer_mart(output, staged)
        )

    def write_test_results() -> Commit:
        results = run_data_tests(landing_tables).withColumn("run_at", lit(run_at))
        return run_with_retry(
            "data tests", lambda: output.table(builds.TEST_RESULTS).replace(results)
        )

    build, _ = run_concurrently(output.spark, replace_marts, write_test_results)
    return RefreshResult(build, retried)


def ingest_transactions(raw: CafeTables, output: Store, run_at: datetime) -> None:
    """Write orders and order items to the landing tables."""
    write_landing_tables(
        _get_landing_store(output), {name: raw[name] for name in TRANSACTIONS}, run_at
    )


def ingest_master_data(raw: CafeTables, output: Store, run_at: datetime) -> None:
    """Write customers and products to the landing tables."""
    write_landing_tables(
        _get_landing_store(output), {name: raw[name] for name in MASTER_DATA}, run_at
    )


def build_if_all_arrived(output: Store, now: datetime) -> Commit | None:
    """Rebuild both marts if every source has a new version since the last build; return the commit, or None.

    The build's final commit records the source versions it consumed, so completing the build and checkpointing
    its inputs happen atomically.
    """
    consumed_versions = output.table(builds.CUSTOMER_MART).note("arrivals", {})
    heads = {name: _get_landing_store(output).table(name).head() for name in TABLES}
    if any(
        head is None or head.version == consumed_versions.get(name)
        for name, head in heads.items()
    ):
        return None
    check_load_freshness(output, now)
    staged = marts.stage(
        load(
            {
                name: _get_landing_store(output).table(name).read(head)
                for name, head in heads.items()
            }
        )
    )
    builds.replace_order_mart(output, staged)
    source_versions = {name: head.version for name, head in heads.items()}
    return builds.replace_customer_mart(output, staged, arrivals=source_versions)


def check_load_freshness(output: Store, now: datetime) -> None:
    """Warn on ageing landing tables and raise on a stale one. Load times come from the commit metadata."""
    for name in TABLES:
        loaded_at = datetime.fromisoformat(
            _get_landing_store(output).table(name).find().notes["loaded_at"]
        )
        status = LOAD_FRESHNESS.status(loaded_at, now)
        if status == STALE:
            raise StaleSource(f"{name} was last loaded at {loaded_at}")
        if status == AGEING:
            log.warning("%s was last loaded at %s", name, loaded_at)


def summarize_build(order_mart: DataFrame, customer_mart: DataFrame) -> DataFrame:
    """Return a single row of totals for a build's order and customer marts."""
    order_totals = order_mart.agg(
        *alias_columns(
            order_count=count("*"),
            item_count=F.sum("count_order_items"),
            revenue=F.sum("order_total"),
        )
    )
    returning_count = count_if(col("customer_type") == marts.RETURNING)
    customer_totals = customer_mart.agg(
        *alias_columns(customer_count=count("*"), returning_customers=returning_count)
    )
    totals = union_all([order_totals, customer_totals])
    return totals.agg(
        *(coalesce(F.sum(name), lit(0)).alias(name) for name in totals.columns)
    )


def summarize_by_location(order_mart: DataFrame, customer_mart: DataFrame) -> DataFrame:
    """Aggregate order count, revenue, food and drink orders, and distinct known customers by location."""
    measures = {
        "order_count": count("*"),
        "revenue": F.sum("order_total"),
        "food_orders": count_if("is_food_order"),
        "drink_orders": count_if("is_drink_order"),
    }
    location_customer_totals = order_mart.groupBy("location_id", "customer_id").agg(
        *alias_columns(**measures)
    )
    known_customers = customer_mart.select("customer_id", lit(True).alias("known"))
    return (
        location_customer_totals.join(known_customers, "customer_id", "left")
        .groupBy("location_id")
        .agg(
            *(F.sum(name).alias(name) for name in measures),
            count("known").alias("known_customers"),
        )
    )


def _get_landing_store(output: Store) -> Store:
    return Store(output.spark, f"{output.path}/landing", CSV)


def _read_landing_tables(output: Store) -> CafeTables:
    return {name: _get_landing_store(output).read(name) for name in TABLES}
