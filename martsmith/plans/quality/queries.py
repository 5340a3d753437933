"""Entry points for running the data quality checks and builds on a directory of mall source tables.

Queries that run a job write its output to scratch storage and return the stored result.
"""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from martsmith.operators.checks import find_foreign_key_violations
from martsmith.plans.clock import DEFAULT_AS_OF, DEFAULT_NOW
from martsmith.plans.quality import assessment, business_rules, gated_build, value_rules
from martsmith.plans.quality.build import build_quality
from martsmith.plans.quality.column_suite import (
    broken_references,
    common_values,
    run_column_suite,
)
from martsmith.sources.mall import Mall
from martsmith.sources.scratch import create_scratch_folder, create_scratch_store


def column_suite(
    spark: SparkSession, data_dir: str, now: datetime = DEFAULT_NOW
) -> DataFrame:
    """Return the result of each declared uniqueness, null, accepted-values and date test."""
    return run_column_suite(
        Mall(spark, data_dir), create_scratch_store(spark, "column-suite"), now
    )


def most_common_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the most common quantities, order statuses and payment methods, and whether all are accepted values."""
    return common_values(Mall(spark, data_dir))


def references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find foreign key values with no matching parent row."""
    return broken_references(Mall(spark, data_dir))


def foreign_billing_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orders whose billing address cannot be matched to their customer, flagging definite violations."""
    mall = Mall(spark, data_dir)
    foreign_key = ["customer_id", "billing_address_id"]
    orders = mall.orders.select("order_id", *foreign_key)
    return find_foreign_key_violations(
        orders, foreign_key, mall.addresses, ["customer_id", "address_id"]
    )


def duplicate_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate products by name and category."""
    return business_rules.duplicate_products(Mall(spark, data_dir).products)


def contact_formats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find customers whose phone number or email address fails validation."""
    return value_rules.check_contact_formats(Mall(spark, data_dir).customers)


def value_ranges(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Find out-of-range ages, prices, margins, order totals and quantities."""
    return value_rules.check_value_ranges(Mall(spark, data_dir), as_of)


def derived_values(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Find line totals, margins and ages that differ from their recalculated values."""
    return value_rules.check_derived_values(Mall(spark, data_dir), as_of)


def distributions(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Check five column statistics against their expected bounds."""
    return value_rules.check_distributions(Mall(spark, data_dir), as_of)


def outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find prices and order totals more than three standard deviations from their mean."""
    return value_rules.find_price_and_total_outliers(Mall(spark, data_dir))


def amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the monthly median and 95th percentile of order, line item and payment amounts."""
    return value_rules.monthly_amount_quantiles(Mall(spark, data_dir))


def key_uniqueness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct counts and uniqueness for the key columns of the large tables."""
    return value_rules.key_uniqueness(Mall(spark, data_dir))


def order_subtotals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orders whose subtotal differs from the sum of their line items."""
    mall = Mall(spark, data_dir)
    return business_rules.find_subtotal_mismatches(mall.orders, mall.order_items)


def payment_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orders whose payments conflict with the order status."""
    mall = Mall(spark, data_dir)
    return business_rules.find_payment_status_conflicts(mall.orders, mall.payments)


def payment_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find unpaid, underpaid and overpaid orders."""
    mall = Mall(spark, data_dir)
    return business_rules.reconcile_payments(mall.orders, mall.payments)


def quality_assessment(
    spark: SparkSession, data_dir: str, now: datetime = DEFAULT_NOW
) -> DataFrame:
    """Publish quality scores for the key columns and return them in ascending order."""
    output = create_scratch_store(spark, "assessment")
    assessment.publish_assessment(Mall(spark, data_dir), output, now)
    return assessment.read_assessment_by_score(output).drop("assessed_at")


def table_scores(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Return each table's overall score, grade and pass rate."""
    return assessment.table_scores(
        assessment.assess_quality(Mall(spark, data_dir), as_of)
    )


def quality_dashboard(
    spark: SparkSession, data_dir: str, now: datetime = DEFAULT_NOW
) -> DataFrame:
    """Publish the assessment, impact matrix and dashboard, then return the dashboard by action."""
    output = create_scratch_store(spark, "dashboard")
    assessment.publish_assessment(Mall(spark, data_dir), output, now)
    assessment.publish_dashboard(output, now)
    return assessment.read_dashboard_by_action(output).drop("assessed_at")


def quality_build(
    spark: SparkSession, data_dir: str, now: datetime = DEFAULT_NOW
) -> DataFrame:
    """Run the full quality build and return one row per model and check."""
    return build_quality(
        spark, data_dir, create_scratch_folder(spark, "quality-build"), now
    )


def gated_build_retry(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Run the gated build, retry with source repairs applied, and return one row per attempt and node."""
    read_source = Mall(spark, data_dir).current
    output = create_scratch_store(spark, "gated-build")
    gated_build.attempt_build(read_source, output, as_of)
    gated_build.attempt_build(
        gated_build.with_source_repairs(read_source), output, as_of, retry=True
    )
    return output.read(gated_build.ATTEMPTS_TABLE)
