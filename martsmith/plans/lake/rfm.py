"""Compute recency, frequency and monetary (RFM) quintiles from an order table published by an upstream job."""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, datediff, least

from martsmith.errors import MartsmithError
from martsmith.functions.times import utc_date
from martsmith.operators.frames import alias_columns
from martsmith.operators.ranking import ntile_from_position, with_ranks
from martsmith.operators.schemas import ModelContract, get_column_types
from martsmith.sources.names import register_external_table
from martsmith.sources.scratch import releasing_scratch
from martsmith.sources.tables import Store

log = logging.getLogger(__name__)

INPUT, SCORES = "rfm_input", "customer_rfm"
INPUT_COLUMNS = ("order_id", "customer_id", "ordered_at", "order_total")
TOP_SCORE = 5


def score_rfm_quintiles(orders: DataFrame) -> DataFrame:
    """Score each customer from 1 to 5 on each RFM metric, where 5 is the best quintile.

    Recency is measured from the latest order date in the dataset. Ties are broken by customer ID, so quintiles
    are evenly sized and customers with equal values may get different scores.
    """
    max_order_date = utc_date(orders.agg(F.max("ordered_at")).scalar())
    rfm_metrics = (
        orders.filter(col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(
            *alias_columns(
                last_day=utc_date(F.max("ordered_at")),
                frequency=count("*"),
                monetary=F.sum("order_total"),
            )
        )
        .select(
            "customer_id",
            datediff(max_order_date, "last_day").alias("recency"),
            "frequency",
            "monetary",
        )
    )
    sort_keys = {
        "r_score": -col("recency"),
        "f_score": col("frequency"),
        "m_score": col("monetary"),
    }
    ranked, total = with_ranks(rfm_metrics, "customer_id", sort_keys)
    return ranked.withColumns(
        {
            score: ntile_from_position(col(score), total, TOP_SCORE)
            for score in sort_keys
        }
    )


def score_customers(
    spark: SparkSession, order_table: str, output_dir: str, database: str | None = None
) -> DataFrame:
    """Score customers from an order table published by any tool, then overwrite and return the score table.

    ``order_table`` is a Parquet directory if it contains a slash, otherwise a catalog table name. It is never modified.
    The job snapshots the columns it uses as a record of its input. With ``database``, both outputs are registered there.
    """
    orders = (
        spark.read.parquet(order_table)
        if "/" in order_table
        else spark.table(order_table)
    )
    return score_orders(orders, Store(spark, output_dir), database)


@releasing_scratch()
def score_orders(
    orders: DataFrame, output: Store, database: str | None = None
) -> DataFrame:
    """Overwrite the snapshot of required order columns and the score table, and return the scores."""
    if missing := [
        name for name in INPUT_COLUMNS if name not in get_column_types(orders.schema)
    ]:
        raise MartsmithError(f"the order table lacks the columns {missing}")
    output.table(INPUT).replace(orders.select(*INPUT_COLUMNS))
    if database:
        register_external_table(output.table(INPUT), database)
    ModelContract("customer_id").publish(
        output.table(SCORES), score_rfm_quintiles(output.read(INPUT))
    )
    if database:
        register_external_table(output.table(SCORES), database)
    scores = output.read(SCORES)
    log.info(
        "%d customers score %d on all three measures",
        scores.filter(is_top_customer()).count(),
        TOP_SCORE,
    )
    return scores


def is_top_customer() -> Column:
    return least("r_score", "f_score", "m_score") == TOP_SCORE
