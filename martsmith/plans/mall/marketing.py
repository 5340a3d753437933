"""Customer segmentation by recency, frequency and monetary value (RFM), using fixed thresholds or clustering.

``orders`` and ``lines`` are the booked orders and order lines, or the persisted fact tables.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    count_distinct,
    datediff,
    greatest,
    least,
    lit,
    log,
    log1p,
)

from martsmith.functions.labels import (
    bucket_at_least,
    bucket_at_most,
    first_matching_label,
)
from martsmith.functions.numbers import exact_mean, money_sum
from martsmith.operators.clustering import ClusterModel
from martsmith.operators.frames import alias_columns, fill_nulls_with_zero
from martsmith.operators.history import is_current_version
from martsmith.operators.joins import aggregate_per_key
from martsmith.sources.scratch import materialize
from martsmith.sources.tables import Store

# Thresholds for each score: maximum days since the last order, minimum order count, minimum spend in yen.
RECENCY_SCORES = {5: 30, 4: 60, 3: 90, 2: 180}
FREQUENCY_SCORES = {5: 10, 4: 5, 3: 3, 2: 2}
MONETARY_SCORES = {5: 100_000, 4: 50_000, 3: 20_000, 2: 10_000}
VALUE_SEGMENTS = {"High Value": 100_000, "Medium Value": 50_000}

CLUSTER_COUNT = 6


def customer_segments(
    orders: DataFrame,
    lines: DataFrame,
    customers: DataFrame,
    as_of: date,
    stored: bool = False,
) -> DataFrame:
    """Assign RFM scores and segments to each customer with a current version in the ``customers`` history.

    Set ``stored`` if ``lines`` is persisted. It is then cheap to sample for skewed customer keys, which avoids a
    second shuffle for all other customers.
    """
    current_customers = customers.filter(is_current_version()).select(
        "customer_id",
        "customer_name",
        "customer_status",
        "customer_tenure_segment",
        "region",
    )
    purchases = (
        aggregate_per_key(lines, "customer_id", _aggregate_purchases)
        if stored
        else _aggregate_purchases(lines)
    )
    joined_df = current_customers.join(
        _aggregate_order_activity(orders, as_of), "customer_id", "left"
    ).join(purchases, "customer_id", "left")
    scores = {
        "recency_score": bucket_at_most(
            col("days_since_last_order"), RECENCY_SCORES, 1
        ),
        "frequency_score": bucket_at_least(col("total_orders"), FREQUENCY_SCORES, 1),
        "monetary_score": bucket_at_least(col("total_spent"), MONETARY_SCORES, 1),
    }
    scored_df = fill_nulls_with_zero(
        joined_df, "total_orders", "total_spent", *purchases.columns[1:]
    ).withColumns(scores)

    recency = col("recency_score")
    frequency = col("frequency_score")
    min_score = least(*scores)
    segment_rules = {
        "Champions": min_score >= 4,
        "Loyal Customers": min_score >= 3,
        "New Customers": (recency >= 4) & (frequency <= 2),
        "At Risk": (recency <= 2) & (frequency >= 3),
        "Lost Customers": (recency <= 2) & (frequency <= 2),
    }
    return scored_df.withColumns(
        {
            "rfm_score": concat(*(col(score).cast("string") for score in scores)),
            "customer_segment": first_matching_label(
                segment_rules, "Potential Loyalists"
            ),
            "customer_value_segment": bucket_at_least(
                col("total_spent"), VALUE_SEGMENTS, "Low Value"
            ),
        }
    )


def cluster_customers(
    orders: DataFrame, customers: DataFrame, as_of: date, output: Store
) -> DataFrame:
    """Cluster the ``customers`` who have orders, and write the model and cluster assignments.

    The RFM features are log-transformed because they are long-tailed; otherwise a few high-spending outliers
    would account for most of the clusters.
    """
    features = {
        "recency_feature": log1p(greatest("days_since_last_order", lit(0))),
        "frequency_feature": log("total_orders"),
        "monetary_feature": log1p("total_spent"),
    }
    customer_activity = _aggregate_order_activity(orders, as_of).join(
        customers, "customer_id", "left_semi"
    )
    features_df = materialize(
        customer_activity.select("customer_id", *alias_columns(**features))
    )
    model = ClusterModel.fit(features_df, list(features), CLUSTER_COUNT)
    output.replace(
        {
            "customer_cluster_model": model.to_rows(output.spark),
            "customer_clusters": features_df.withColumn("cluster_id", model.nearest()),
        }
    )
    return output.read("customer_clusters")


def _aggregate_purchases(lines: DataFrame) -> DataFrame:
    return lines.groupBy("customer_id").agg(
        count_distinct("product_id").alias("unique_products_purchased"),
        F.sum("quantity").alias("total_items_purchased"),
    )


def _aggregate_order_activity(orders: DataFrame, as_of: date) -> DataFrame:
    return orders.groupBy("customer_id").agg(
        count("*").alias("total_orders"),
        money_sum("total_amount").alias("total_spent"),
        exact_mean("total_amount").alias("avg_order_value"),
        F.min("order_date").alias("first_order_date"),
        F.max("order_date").alias("last_order_date"),
        datediff(lit(as_of), F.max("order_date")).alias("days_since_last_order"),
    )
