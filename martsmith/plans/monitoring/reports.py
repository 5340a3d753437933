"""Daily anomaly and operations reports, each combining several checks and assigning severity levels."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit, try_divide, when

from martsmith.functions.numbers import exceeds_threshold, money_sum
from martsmith.functions.times import HOUR, elapsed, utc_midnight
from martsmith.operators import anomalies
from martsmith.operators.frames import alias_columns, union_all, union_with_label
from martsmith.plans.clock import get_business_date
from martsmith.plans.monitoring.orders import trailing_volume
from martsmith.plans.monitoring.sources import source_freshness
from martsmith.plans.quality.business_rules import (
    filter_completed_payments,
    find_payment_mismatches,
)
from martsmith.plans.quality.value_rules import amount_outliers
from martsmith.sources.mall import Mall
from martsmith.sources.scratch import materialize

# Anomaly report: order staleness thresholds in hours, and the thresholds that escalate each anomaly type's severity.
STALE_HOURS, CRITICALLY_STALE_HOURS = 6, 12
CRITICAL_OUTLIER_SCORE = 5
HIGH_DAILY_PERCENT = 100
HIGH_WEEKDAY_SCORE = 3

# Operations report: threshold pairs are (warning, critical) and apply when a value exceeds them.
SOURCE_AGE_THRESHOLDS_HOURS = (12, 24)
NULL_PERCENT_THRESHOLDS = (5, 10)
EXCESSIVE_ORDER_AMOUNT = 1_000_000


def anomaly_report(orders: DataFrame, now: datetime) -> DataFrame:
    """Report amount outliers, stale data, sudden day-over-day changes and weekday anomalies, one row per finding."""
    z_score, percent_change, metric_date, age_hours = (
        col(name) for name in ("z_score", "percent_change", "metric_date", "hours")
    )
    daily_aggs = alias_columns(sales=money_sum("total_amount"), orders=count("*"))
    daily_totals = materialize(
        orders.groupBy(*alias_columns(metric_date="order_date")).agg(*daily_aggs)
    )
    freshness = daily_totals.agg(
        elapsed(utc_midnight(F.max(metric_date)), lit(now), HOUR).alias("hours")
    )
    findings_by_type = {
        "STATISTICAL_OUTLIER": _format_findings(
            amount_outliers(orders, "order_id", "total_amount"),
            metric="order_amount",
            entity=col("row_id"),
            value="value",
            score=z_score,
            severity=when(
                exceeds_threshold(z_score, CRITICAL_OUTLIER_SCORE), "CRITICAL"
            ),
        ),
        "FRESHNESS_VIOLATION": _format_findings(
            freshness.filter(age_hours > STALE_HOURS),
            metric="data_freshness",
            entity=lit("mall_orders"),
            value="hours",
            score=lit(None),
            severity=when(age_hours > CRITICALLY_STALE_HOURS, "CRITICAL"),
        ),
        "DAILY_ANOMALY": _format_findings(
            anomalies.detect_sudden_changes(
                daily_totals.select(metric_date, *alias_columns(daily_value="sales"))
            ),
            metric="daily_volume",
            entity=metric_date,
            value="daily_value",
            score=percent_change,
            severity=when(
                exceeds_threshold(percent_change, HIGH_DAILY_PERCENT), "HIGH"
            ),
        ),
        "SEASONAL_ANOMALY": _format_findings(
            anomalies.detect_weekday_outliers(
                daily_totals.select(metric_date, *alias_columns(daily_value="orders"))
            ),
            metric="weekly_pattern",
            entity=metric_date,
            value="daily_value",
            score=z_score,
            severity=when(exceeds_threshold(z_score, HIGH_WEEKDAY_SCORE), "HIGH"),
        ),
    }
    return union_with_label("anomaly_type", findings_by_type)


def operations_report(mall: Mall, now: datetime) -> DataFrame:
    """Report stale sources, anomalous previous-day order volume, rule violations and high null rates, one row per issue."""
    issues_by_type = {
        "FRESHNESS_VIOLATION": _find_stale_sources(mall, now),
        "VOLUME_ANOMALY": _check_previous_day_volume(mall.orders, now),
        "BUSINESS_RULE_VIOLATION": _count_rule_violations(
            mall.orders, mall.payments, now
        ),
        "QUALITY_DEGRADATION": _check_null_rates(mall),
    }
    severity = when(col("is_critical"), "CRITICAL").otherwise("WARNING")
    return union_with_label("issue_type", issues_by_type).select(
        "issue_type",
        "detail",
        *alias_columns(
            metric_value=col("metric_value").cast("double"), severity=severity
        ),
    )


def _format_findings(
    df: DataFrame,
    metric: str,
    entity: Column,
    value: str,
    score: Column,
    severity: Column,
) -> DataFrame:
    """Map findings to the anomaly report schema. A null ``severity`` defaults to MEDIUM."""
    return df.select(
        *alias_columns(
            metric_name=lit(metric),
            entity_id=entity.cast("string"),
            metric_value=col(value).cast("double"),
            anomaly_score=score.cast("double"),
            severity_level=coalesce(severity, lit("MEDIUM")),
        )
    )


def _find_stale_sources(mall: Mall, now: datetime) -> DataFrame:
    freshness = source_freshness(
        mall, now, ["mall_customers", "mall_orders", "mall_payments"]
    )
    return _filter_threshold_breaches(
        freshness.select(*alias_columns(detail="table_name", metric_value="hours_old")),
        *SOURCE_AGE_THRESHOLDS_HOURS,
    )


def _check_previous_day_volume(orders: DataFrame, now: datetime) -> DataFrame:
    today = get_business_date(now)
    status = col("anomaly_status")
    daily_volume = trailing_volume(
        orders.filter(col("order_date") >= today - timedelta(days=7))
    )
    volume_anomalies = daily_volume.filter(
        (col("metric_date") == today - timedelta(days=1)) & (status != anomalies.NORMAL)
    )
    return volume_anomalies.select(
        *alias_columns(
            detail=lit("daily_orders"),
            metric_value="daily_count",
            is_critical=status == anomalies.DROP,
        )
    )


def _count_rule_violations(
    orders: DataFrame, payments: DataFrame, now: datetime
) -> DataFrame:
    total_amount = col("total_amount")
    order_violations = orders.agg(
        *alias_columns(
            negative_amounts=count_if(total_amount < 0),
            future_orders=count_if(col("order_date") > get_business_date(now)),
            excessive_order_amounts=count_if(total_amount > EXCESSIVE_ORDER_AMOUNT),
        )
    )
    payment_violations = find_payment_mismatches(
        filter_completed_payments(payments), orders
    ).agg(count("*").alias("payment_amount_mismatch"))
    violation_counts = union_all(
        df.unpivot([], None, "detail", "metric_value")
        for df in (order_violations, payment_violations)
    )
    return _filter_threshold_breaches(violation_counts, warning=0, critical=0)


def _check_null_rates(mall: Mall) -> DataFrame:
    def compute_null_rate(df: DataFrame, column: str) -> DataFrame:
        return df.agg(
            try_divide(count_if(col(column).isNull()) * 100, count("*")).alias(
                "metric_value"
            )
        )

    null_rates = {
        "customer_email_nulls": compute_null_rate(mall.customers, "email"),
        "product_price_nulls": compute_null_rate(mall.products, "unit_price"),
    }
    return _filter_threshold_breaches(
        union_with_label("detail", null_rates), *NULL_PERCENT_THRESHOLDS
    )


def _filter_threshold_breaches(
    metrics: DataFrame, warning: float, critical: float
) -> DataFrame:
    value = col("metric_value")
    return metrics.filter(value > warning).withColumn("is_critical", value > critical)
