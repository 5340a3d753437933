"""Quality scores for the mall's key columns, aggregated per table and prioritized by business impact."""

from __future__ import annotations

from datetime import date, datetime
from importlib import resources

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, desc_nulls_last, lit

from martsmith.functions.labels import bucket_at_least, bucket_at_most
from martsmith.functions.numbers import percentage
from martsmith.operators import checks, scores
from martsmith.operators.frames import (
    create_literal_df,
    alias_columns,
    union_all,
    union_with_label,
)
from martsmith.operators.joins import Salting
from martsmith.operators.ranking import with_report_position
from martsmith.operators.suites import ChecksFailed
from martsmith.plans.clock import get_business_date
from martsmith.plans.mall.staging import customer_age
from martsmith.sources.files import Folder
from martsmith.sources.formats import CSV
from martsmith.sources.mall import Mall
from martsmith.sources.scratch import create_scratch_folder
from martsmith.sources.tables import Commit, Store

ASSESSMENT = "quality_assessment"
IMPACT_MATRIX = "business_impact_matrix"
DASHBOARD = "quality_dashboard"

# Minimum score for each grade, and maximum number of failed assessments for each status indicator.
GRADES = {"EXCELLENT": 95, "GOOD": 80, "FAIR": 60}
INDICATORS = {"🟢 All Checks Passing": 0, "🟡 Minor Issues": 2}

# Action and execution priority by business impact and data contamination. Other combinations default to MONITOR.
PRIORITIES = [
    ("HIGH", "HIGH", "URGENT_FIX", 1),
    ("HIGH", "MEDIUM", "IMPROVE", 2),
    ("MEDIUM", "HIGH", "IMPROVE", 3),
    ("HIGH", "LOW", "MAINTAIN", 4),
    ("MEDIUM", "MEDIUM", "MONITOR", 5),
    ("LOW", "HIGH", "CONSIDER_FIX", 6),
]
DEFAULT_PRIORITY = {"action_priority": "MONITOR", "execution_priority": 6}
UNLISTED_TABLE_DEFAULTS = {
    "business_impact": "UNKNOWN",
    "data_contamination": "UNKNOWN",
    "action_priority": "ASSESS",
    "execution_priority": 99,
}

_IMPACT_LIST_SCHEMA = "table_name string, key_field string, business_impact string, data_contamination string, reason string"
_PRIORITIES_SCHEMA = "business_impact string, data_contamination string, action_priority string, execution_priority int"


def assess_quality(mall: Mall, as_of: date) -> DataFrame:
    """Compute quality scores, one row per table, quality dimension and column."""
    customers = mall.customers.withColumn("age", customer_age(as_of))
    products = mall.products
    orders = mall.orders
    items = mall.order_items
    customer_rules = {
        "email": col("email").contains("@"),
        "age": col("age").between(0, 150),
    }
    product_rules = {"unit_price": col("unit_price") > 0}
    item_rules = {column: col(column) > 0 for column in ("quantity", "line_total")}
    customer_identifiers = ["customer_id", "customer_name", "email"]
    item_columns = ["order_item_id", "order_id", *item_rules]
    measurements = {
        "mall_customers": [
            scores.profile_columns(
                customers,
                ["customer_id", "email"],
                customer_rules,
                unique=customer_identifiers,
            )
        ],
        "mall_products": [
            scores.profile_columns(
                products,
                ["product_id", "unit_price"],
                product_rules,
                unique=["product_id"],
            )
        ],
        "mall_orders": [
            scores.profile_columns(
                orders, ["order_id", "customer_id"], unique=["order_id"]
            ),
            scores.measure_key_consistency(orders, "customer_id", customers),
        ],
        "mall_order_items": [
            scores.profile_columns(
                items, item_columns, item_rules, unique=["order_item_id"]
            ),
            scores.measure_key_consistency(items, "order_id", orders),
        ],
        "mall_payments": [
            scores.measure_amount_consistency(
                mall.payments,
                "payment_amount",
                orders,
                "order_id",
                "total_amount",
                salting=Salting("payment_id"),
            )
        ],
    }
    metrics_by_table = {table: union_all(dfs) for table, dfs in measurements.items()}
    return scores.with_quality_scores(union_with_label("table_name", metrics_by_table))


def table_scores(assessment: DataFrame) -> DataFrame:
    """Aggregate quality scores per table. The grade is based on the unrounded mean."""
    score = col("quality_score")
    passed_count = count_if(col("quality_status") == "PASS")
    is_excellent = score >= GRADES["EXCELLENT"]
    is_at_least_good = score >= GRADES["GOOD"]
    return assessment.groupBy("table_name").agg(
        *alias_columns(
            overall_quality_score=F.round(avg(score), 2).cast("decimal(5,2)"),
            min_quality_score=F.min(score),
            max_quality_score=F.max(score),
            quality_grade=bucket_at_least(avg(score), GRADES, "POOR"),
            excellent_dimensions=count_if(is_excellent),
            good_dimensions=count_if(is_at_least_good & ~is_excellent),
            poor_dimensions=count_if(~is_at_least_good),
            total_assessments=count("*"),
            passed_assessments=passed_count,
            failed_assessments=count("*") - passed_count,
            pass_rate=percentage(passed_count, count("*")).cast("decimal(5,2)"),
        )
    )


def read_impact_list(spark: SparkSession, path: str | None = None) -> DataFrame:
    """Read each table's business-assigned impact ratings from a CSV file that non-programmers can edit.

    If ``path`` is omitted, the bundled CSV is first copied to a scratch folder that executors can read.
    """
    if path is None:
        path = create_scratch_folder(spark, "impact-list")
        bundled_csv = resources.files(__package__).joinpath("business_impact.csv")
        Folder(spark, path).create_text(
            bundled_csv.name, bundled_csv.read_text(encoding="utf-8")
        )
    return CSV.reader(spark, _IMPACT_LIST_SCHEMA).load(path)


def build_impact_matrix(impact_list: DataFrame) -> DataFrame:
    """Assign each entry an action and execution priority based on its business impact and data contamination."""
    priorities = create_literal_df(
        impact_list.sparkSession, PRIORITIES, _PRIORITIES_SCHEMA
    )
    joined = impact_list.join(
        priorities, ["business_impact", "data_contamination"], "left"
    )
    return joined.select(*impact_list.columns, *DEFAULT_PRIORITY).fillna(
        DEFAULT_PRIORITY
    )


def build_dashboard(table_scores: DataFrame, impact_matrix: DataFrame) -> DataFrame:
    """Join table scores to the impact matrix and rank by priority. A table with several entries gets a row for each."""
    dashboard = table_scores.join(impact_matrix, "table_name", "left").select(
        "table_name",
        "key_field",
        "overall_quality_score",
        "quality_grade",
        "pass_rate",
        "failed_assessments",
        bucket_at_most(
            col("failed_assessments"), INDICATORS, "🔴 Critical Issues"
        ).alias("status_indicator"),
        *UNLISTED_TABLE_DEFAULTS,
    )
    sort_keys = [
        "execution_priority",
        desc_nulls_last("overall_quality_score"),
        "table_name",
        "key_field",
    ]
    return with_report_position(dashboard.fillna(UNLISTED_TABLE_DEFAULTS), *sort_keys)


def publish_assessment(mall: Mall, output: Store, now: datetime) -> Commit:
    """Overwrite the assessment table, adding the run timestamp. Raise ``ChecksFailed`` if a score is outside 0 to 100."""
    table = output.table(ASSESSMENT)
    staged = table.stage(
        assess_quality(mall, get_business_date(now))
        .withColumn("assessed_at", lit(now))
        .repartition(1)
    )
    if not checks.find_out_of_range_rows(
        table.read(staged), "quality_score", 0, 100
    ).isEmpty():
        table.discard(staged)
        raise ChecksFailed("a quality score lies outside 0 to 100")
    return table.commit(staged, "replace")


def publish_dashboard(
    output: Store, now: datetime, impact_list_path: str | None = None
) -> Commit:
    """Overwrite the impact matrix and the dashboard using the published assessment, adding the run timestamp."""
    impact_matrix = build_impact_matrix(
        read_impact_list(output.spark, impact_list_path)
    )
    tables = {
        IMPACT_MATRIX: impact_matrix,
        DASHBOARD: build_dashboard(
            table_scores(output.read(ASSESSMENT)), impact_matrix
        ),
    }
    timestamped_tables = {
        name: df.withColumn("assessed_at", lit(now)) for name, df in tables.items()
    }
    return output.replace(timestamped_tables)[DASHBOARD]


def read_assessment_by_score(output: Store) -> DataFrame:
    """Read the published assessment, sorted by ascending quality score."""
    return output.read(ASSESSMENT).orderBy(
        "quality_score", "table_name", "quality_dimension", "column_name"
    )


def read_dashboard_by_action(output: Store) -> DataFrame:
    """Read the published dashboard, sorted by action and then position."""
    return output.read(DASHBOARD).orderBy("action_priority", "position")
