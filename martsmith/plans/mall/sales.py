"""Sales marts.

``orders`` and ``lines`` are the booked orders and order lines, or the persisted fact tables with the same rows.
Marts that join the two internally also accept all valid staged lines. ``customers`` and ``products`` are
the dimension history tables.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    datediff,
    explode,
    lag,
    lit,
    pmod,
    size,
    try_divide,
    when,
)

from martsmith.functions.labels import bucket_at_least, bucket_at_most
from martsmith.functions.numbers import money_sum, percentage
from martsmith.operators.frames import alias_columns, fill_nulls_with_zero
from martsmith.operators.history import is_current_version
from martsmith.operators.joins import aggregate_per_key, lookup
from martsmith.operators.ranking import with_ranks, with_group_position_bounds
from martsmith.operators.series import (
    date_range,
    moving_average,
    previous_value,
    running_total,
)
from martsmith.operators.slices import MonthSlices
from martsmith.plans.mall.dates import FIRST_DAY, calendar_attributes
from martsmith.plans.mall.dimensions import CUSTOMER_HISTORY, PRODUCT_HISTORY
from martsmith.plans.mall.facts import BY_LINE, BY_ORDER, partition_columns
from martsmith.plans.mall.staging import quantity_type

# Lower bounds: order total in yen, and quantity per order line.
ORDER_VALUE_SEGMENTS = {"High": 30_000, "Medium": 10_000}
PURCHASE_PATTERNS = {"Bulk": 4, "Multiple": 2}

# Upper bounds: fraction of products with higher sales, and days since the last sale.
ABC_CLASSES = {"A": 0.2, "B": 0.5}
LIFECYCLE_STAGES = {"Active": 30, "Declining": 90, "At Risk": 180}

# Number of hash buckets per day used to count distinct customers or products.
_ID_BUCKETS_PER_DAY = 128

_WIDE_ORDER_COLUMNS = [
    "order_status",
    "order_size_segment",
    "subtotal",
    "tax_amount",
    "shipping_fee",
    "total_amount",
]
_WIDE_CUSTOMER_COLUMNS = [
    "customer_name",
    "email",
    "customer_status",
    "customer_tenure_segment",
    "prefecture",
    "city",
    "region",
    "registration_date",
]
_WIDE_PRODUCT_COLUMNS = [
    "product_name",
    "product_code",
    "sku",
    "price_tier",
    "category_name",
    "supplier_name",
    "product_status",
]


def daily_sales(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Aggregate sales by day. Days without orders are excluded from the output, changes and moving averages."""
    amount_columns = ("subtotal", "tax_amount", "shipping_fee")
    order_aggs = alias_columns(orders=count("*"), priced=count("total_amount"))
    order_aggs += [
        F.sum(column).alias(column) for column in ("total_amount", *amount_columns)
    ]
    order_metrics = _preaggregate_by_day(orders, "customer_id", order_aggs).agg(
        F.sum("orders").alias("order_count"),
        F.sum("distinct_ids").alias("customer_count"),
        money_sum("total_amount").alias("total_sales"),
        try_divide(F.sum("total_amount").cast("double"), F.sum("priced")).alias(
            "avg_order_value"
        ),
        *(money_sum(column).alias(column) for column in amount_columns),
    )
    line_metrics = _preaggregate_by_day(
        lines,
        "product_id",
        alias_columns(quantity=F.sum("quantity"), sales=F.sum("line_total")),
    ).agg(
        F.sum("distinct_ids").alias("unique_products_sold"),
        F.sum("quantity").alias("total_quantity_sold"),
        money_sum("sales").alias("total_product_sales"),
    )
    daily_df = order_metrics.join(line_metrics, "date_key", "left")
    metric_columns = daily_df.columns[1:]
    enriched_df = daily_df.select(
        "date_key", *calendar_attributes("date_key", "weekday_flag"), *metric_columns
    )
    return _with_sales_trend(fill_nulls_with_zero(enriched_df, *metric_columns))


def calendar_sales(orders: DataFrame, as_of: date) -> DataFrame:
    """Return sales per calendar day from the first order through ``as_of``, zero-filling days without orders."""
    daily_totals = orders.groupBy(col("order_date").alias("date_key")).agg(
        count("*").alias("order_count"), money_sum("total_amount").alias("total_sales")
    )
    date_spine = date_range(orders.sparkSession, FIRST_DAY, as_of, "date_key")
    daily_df = fill_nulls_with_zero(
        date_spine.join(daily_totals, "date_key", "left"), "order_count", "total_sales"
    )
    since_first_order_df = daily_df.withColumn(
        "has_opened", running_total("order_count", "date_key") > 0
    ).filter("has_opened")
    return _with_sales_trend(since_first_order_df.drop("has_opened"))


def sales_wide(
    orders: DataFrame,
    lines: DataFrame,
    customers: DataFrame,
    products: DataFrame,
    slices: MonthSlices | None = None,
) -> DataFrame:
    """Denormalize lines with order and point-in-time customer and product attributes, for tools that can't join.

    Lines missing a customer or product version are dropped. With ``slices``, which requires the fact tables, each
    line is denormalized only in the task that writes it.
    """
    product_columns = [
        *_WIDE_PRODUCT_COLUMNS,
        *alias_columns(product_unit_price="unit_price"),
    ]
    if slices:
        order_headers = orders.select(
            "order_id",
            "customer_id",
            "customer_version",
            *_WIDE_ORDER_COLUMNS,
            *alias_columns(_day="order_date"),
        )
        salting = BY_LINE.as_in(lines)
        group = slices.group_by_owner(lines, "order_id", "customer_id")
        enriched_lines = slices.lookup(
            lines,
            order_headers,
            "order_id",
            ("_day", "_day"),
            "inner",
            salting=salting,
            group=group,
        )
        enriched_lines = enriched_lines.withColumn("order_date", col("_day"))
        slice_assignment = slices.assign(lines, "order_id", salting, group)
        enriched_lines = CUSTOMER_HISTORY.join_by_number(
            enriched_lines,
            customers,
            "customer_version",
            _WIDE_CUSTOMER_COLUMNS,
            "inner",
            slices,
            slice_assignment,
        )
        wide_df = PRODUCT_HISTORY.join_by_number(
            enriched_lines,
            products,
            "product_version",
            product_columns,
            "inner",
            slices,
            slice_assignment,
        )
    else:
        enriched_orders = CUSTOMER_HISTORY.join_as_of(
            orders, customers, "order_date", _WIDE_CUSTOMER_COLUMNS, "inner", BY_ORDER
        )
        order_headers = enriched_orders.select(
            "order_id",
            "order_date",
            "customer_id",
            *_WIDE_ORDER_COLUMNS,
            *_WIDE_CUSTOMER_COLUMNS,
        )
        enriched_lines = lookup(
            lines.drop("order_date", "customer_id"),
            order_headers,
            "order_id",
            "inner",
            salting=BY_LINE,
        )
        wide_df = PRODUCT_HISTORY.join_as_of(
            enriched_lines,
            products,
            "order_date",
            product_columns,
            "inner",
            BY_LINE.as_in(lines),
        )
    price_difference = col("unit_price") - col("product_unit_price")
    return wide_df.select(
        "order_item_id",
        "order_id",
        "order_date",
        *_WIDE_ORDER_COLUMNS,
        "customer_id",
        *_WIDE_CUSTOMER_COLUMNS,
        "product_id",
        *_WIDE_PRODUCT_COLUMNS,
        "product_unit_price",
        col("unit_price").alias("order_unit_price"),
        "quantity",
        "line_total",
        quantity_type().alias("quantity_type"),
        *calendar_attributes(
            "order_date",
            "year",
            "month",
            "quarter",
            "day_name",
            "weekday_flag",
            "fiscal_year",
            "fiscal_quarter",
        ),
        *alias_columns(
            price_difference=price_difference.cast("decimal(12,2)"),
            price_change_percent=percentage(
                price_difference, col("product_unit_price")
            ).cast("decimal(15,2)"),
            order_value_segment=bucket_at_least(
                col("total_amount"), ORDER_VALUE_SEGMENTS, "Low"
            ),
            purchase_pattern=bucket_at_least(
                col("quantity"), PURCHASE_PATTERNS, "Single"
            ),
        ),
        *partition_columns(slices),
    )


def product_performance(
    lines: DataFrame, products: DataFrame, as_of: date, origin: DataFrame | None = None
) -> DataFrame:
    """Rank current products by sales, quantity and distinct customers, and add their ABC class and lifecycle stage.

    If ``lines`` is the result of a join, pass its source table as ``origin`` to detect skewed product keys there.
    """
    product_sales = aggregate_per_key(
        lines, "product_id", lambda df: _aggregate_product_sales(df, as_of), origin
    )
    current_products = products.filter(is_current_version()).select(
        "product_id",
        "product_name",
        "sku",
        "unit_price",
        "price_tier",
        "category_name",
        "supplier_name",
        "product_status",
    )
    rank_metrics = {
        "sales_rank": "total_sales",
        "quantity_rank": "total_quantity_sold",
        "customer_rank": "unique_customers",
    }
    product_metrics = fill_nulls_with_zero(
        current_products.join(product_sales, "product_id", "left"),
        "order_count",
        *rank_metrics.values(),
    )
    ranked_df, product_count = with_ranks(
        product_metrics,
        "product_id",
        {name: -col(metric) for name, metric in rank_metrics.items()},
    )

    rank_denominator = max(product_count - 1, 1)
    return with_group_position_bounds(
        ranked_df, "total_sales", "sales_rank", first="best_tied", last="worst_tied"
    ).select(
        *ranked_df.columns,
        *alias_columns(
            sales_percentile=(product_count - col("worst_tied")) / rank_denominator,
            abc_category=bucket_at_most(
                (col("best_tied") - 1) / rank_denominator, ABC_CLASSES, "C"
            ),
            product_lifecycle_stage=bucket_at_most(
                col("days_since_last_sale"), LIFECYCLE_STAGES, "Inactive"
            ),
        ),
    )


def category_sales_rollup(
    orders: DataFrame, lines: DataFrame, products: DataFrame, category_tree: DataFrame
) -> DataFrame:
    """Roll up sales for each category and its descendants, using each product's category as of the order date.

    An order counts once per ancestor, even if it spans several descendants. When sorted by lineage, an order's
    categories under the same ancestor are adjacent, so only the first is counted. This avoids shuffling one row
    per order and ancestor, and each window partition has at most one row per category.
    """
    order_dates = orders.select("order_id", "order_date")
    dated_lines = lookup(
        lines.drop("order_date"), order_dates, "order_id", "inner", salting=BY_LINE
    )
    categorized_lines = PRODUCT_HISTORY.join_as_of(
        dated_lines,
        products,
        "order_date",
        ["category_id"],
        "inner",
        BY_LINE.as_in(lines),
    )
    order_category_totals = categorized_lines.groupBy("order_id", "category_id").agg(
        F.sum("line_total").alias("sales"), F.sum("quantity").alias("quantity")
    )
    previous_lineage = lag("lineage").over(
        Window.partitionBy("order_id").orderBy("lineage")
    )
    exploded_df = (
        lookup(
            order_category_totals,
            category_tree.select("category_id", "lineage"),
            "category_id",
            "inner",
        )
        .withColumn("already_counted", coalesce(previous_lineage, array()))
        .withColumn("ancestor_id", explode("lineage"))
    )
    ancestor_id = col("ancestor_id")
    ancestor_totals = exploded_df.groupBy(ancestor_id).agg(
        money_sum(when(ancestor_id == col("category_id"), col("sales"))).alias(
            "own_sales"
        ),
        money_sum("sales").alias("total_sales"),
        F.sum("quantity").alias("total_quantity"),
        count_if(~array_contains("already_counted", ancestor_id)).alias("order_count"),
    )
    categories = category_tree.select("category_id", "category_path", "depth")
    joined_df = categories.join(
        ancestor_totals.withColumnRenamed("ancestor_id", "category_id"),
        "category_id",
        "left",
    )
    return fill_nulls_with_zero(
        joined_df, "own_sales", "total_sales", "total_quantity", "order_count"
    )


def _preaggregate_by_day(
    df: DataFrame, id_column: str, agg_exprs: list[Column]
) -> GroupedData:
    """Compute ``agg_exprs`` and ``distinct_ids`` per day and hash bucket of ``id_column``, then group by day.

    Summing the partial aggregates gives each day's totals and distinct ID count. ``count_distinct`` would shuffle
    a row with all the aggregates for every day and ID; this shuffles the IDs as sets instead.
    """
    hash_bucket = pmod(F.hash(id_column), lit(_ID_BUCKETS_PER_DAY))
    bucket_groups = df.groupBy(col("order_date").alias("date_key"), hash_bucket)
    return bucket_groups.agg(
        size(collect_set(id_column)).alias("distinct_ids"), *agg_exprs
    ).groupBy("date_key")


def _aggregate_product_sales(lines: DataFrame, as_of: date) -> DataFrame:
    # Each order has one customer, so per-customer distinct order counts can be summed per product.
    product_customer_totals = lines.groupBy("product_id", "customer_id").agg(
        *alias_columns(
            orders=count_distinct("order_id"),
            lines=count("unit_price"),
            prices=F.sum("unit_price"),
        ),
        *alias_columns(quantity=F.sum("quantity"), sales=F.sum("line_total")),
        *alias_columns(first_sale=F.min("order_date"), last_sale=F.max("order_date")),
    )
    return product_customer_totals.groupBy("product_id").agg(
        F.sum("orders").alias("order_count"),
        count("customer_id").alias("unique_customers"),
        F.sum("quantity").alias("total_quantity_sold"),
        money_sum("sales").alias("total_sales"),
        try_divide(F.sum("prices").cast("double"), F.sum("lines")).alias(
            "avg_selling_price"
        ),
        F.min("first_sale").alias("first_sale_date"),
        F.max("last_sale").alias("last_sale_date"),
        datediff(lit(as_of), F.max("last_sale")).alias("days_since_last_sale"),
    )


def _with_sales_trend(daily_df: DataFrame) -> DataFrame:
    previous_sales = previous_value("total_sales", "date_key")
    return daily_df.withColumns(
        {
            "prev_day_sales": previous_sales,
            "sales_change": (col("total_sales") - previous_sales).cast("decimal(20,2)"),
            "sales_7day_avg": moving_average("total_sales", "date_key", 7),
            "sales_30day_avg": moving_average("total_sales", "date_key", 30),
        }
    )
