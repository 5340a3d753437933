"""Full data quality build: contract-enforced marts, quality scores and business rule checks with stored failures."""

from __future__ import annotations

import logging
from collections.abc import Callable
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from martsmith.operators.schemas import ContractViolation
from martsmith.operators.suites import BUILT, FAIL, MODEL, WARN, Audit, Outcome
from martsmith.plans.clock import get_business_date
from martsmith.plans.monitoring import reports
from martsmith.plans.quality import assessment, business_rules, marts, value_rules
from martsmith.session import run_concurrently
from martsmith.sources.mall import Mall
from martsmith.sources.scratch import releasing_scratch
from martsmith.sources.tables import Store

log = logging.getLogger(__name__)


@releasing_scratch()
def build_quality(
    spark: SparkSession, input_dir: str, output_dir: str, now: datetime
) -> DataFrame:
    """Build all models, run all checks, log the results as one invocation and return them from the audit log.

    Nodes run concurrently, since the only dependency is the dashboard's on the assessment. Failed checks are
    reported but never abort this build. Use ``gated_build`` to block marts when their source tests fail.
    """
    mall = Mall(spark, input_dir)
    output = Store(spark, output_dir)
    as_of = get_business_date(now)
    audit = Audit(output)

    def build_quality_tables() -> list[Outcome]:
        assessment_commit = assessment.publish_assessment(mall, output, now)
        dashboard_commit = assessment.publish_dashboard(output, now)
        return [
            Outcome(
                assessment.ASSESSMENT, MODEL, BUILT, assessment_commit.rows_written
            ),
            Outcome(assessment.DASHBOARD, MODEL, BUILT, dashboard_commit.rows_written),
        ]

    def build_mart(name: str) -> list[Outcome]:
        try:
            return [
                Outcome(
                    name,
                    MODEL,
                    BUILT,
                    marts.publish_mart(name, mall.current, output, as_of).rows_written,
                )
            ]
        except ContractViolation as exc:
            log.error("%s was not published: %s", name, exc)
            return [Outcome(name, MODEL, FAIL, 0)]

    def run_check(
        name: str, severity: str, find_failures: Callable[[], DataFrame]
    ) -> list[Outcome]:
        return [audit.store_failures(name, find_failures(), severity)]

    nodes = [
        build_quality_tables,
        *(partial(build_mart, name) for name in marts.CONTRACTS),
        *(
            partial(run_check, name, *rule)
            for name, rule in _business_rules(mall, now).items()
        ),
    ]
    audit.log(
        [result for results in run_concurrently(spark, *nodes) for result in results],
        now,
    )
    for problem in audit.latest_problems().collect():
        log.warning(
            "%s: %s with %d rows", problem.node, problem.status, problem.row_count
        )
    return audit.latest_outcomes().select("node", "kind", "row_count", "status")


def _business_rules(
    mall: Mall, now: datetime
) -> dict[str, tuple[str, Callable[[], DataFrame]]]:
    """Map each check name to its severity and a callable that returns its failing rows."""
    as_of = get_business_date(now)
    return {
        "operations_monitor": (WARN, lambda: reports.operations_report(mall, now)),
        "anomaly_report": (WARN, lambda: reports.anomaly_report(mall.orders, now)),
        "check_value_ranges": (
            WARN,
            lambda: value_rules.check_value_ranges(mall, as_of),
        ),
        "check_derived_values": (
            FAIL,
            lambda: value_rules.check_derived_values(mall, as_of),
        ),
        "check_contact_formats": (
            WARN,
            lambda: value_rules.check_contact_formats(mall.customers),
        ),
        "check_duplicate_products": (
            FAIL,
            lambda: business_rules.duplicate_products(mall.products),
        ),
        "check_payment_states": (
            WARN,
            lambda: business_rules.find_payment_status_conflicts(
                mall.orders, mall.payments
            ),
        ),
        "check_payment_reconciliation": (
            WARN,
            lambda: business_rules.reconcile_payments(mall.orders, mall.payments),
        ),
    }
