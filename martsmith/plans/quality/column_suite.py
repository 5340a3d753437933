"""Column-level and foreign key checks for the mall source tables."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable
from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    bool_and,
    bool_or,
    col,
    collect_list,
    desc,
    inline,
    lit,
    split,
    struct,
    when,
)

from martsmith.functions.times import DAY, HOUR
from martsmith.operators import checks
from martsmith.operators.frames import explode_records, alias_columns, union_all
from martsmith.operators.ranking import with_report_position
from martsmith.operators.suites import PASS, WARN, Audit, Check
from martsmith.plans.clock import get_business_date
from martsmith.sources.mall import (
    CUSTOMER_STATUSES,
    ORDER_STATUSES,
    PAYMENT_METHODS,
    PAYMENT_STATUSES,
    Mall,
)
from martsmith.sources.tables import Store

# Identifier columns, which must be unique and non-null.
IDENTIFIER_COLUMNS = [
    ("mall_customers", "customer_id"),
    ("mall_customers", "email"),
    ("mall_products", "product_id"),
    ("mall_orders", "order_id"),
    ("mall_order_items", "order_item_id"),
    ("mall_payments", "payment_id"),
]

# Maps each parent (table, key) to the child (table, column) pairs that reference it.
FOREIGN_KEYS = {
    ("mall_customers", "customer_id"): [
        ("mall_orders", "customer_id"),
        ("mall_addresses", "customer_id"),
    ],
    ("mall_addresses", "address_id"): [
        ("mall_orders", "shipping_address_id"),
        ("mall_orders", "billing_address_id"),
    ],
    ("mall_orders", "order_id"): [
        ("mall_order_items", "order_id"),
        ("mall_payments", "order_id"),
        ("mall_shipments", "order_id"),
    ],
    ("mall_products", "product_id"): [("mall_order_items", "product_id")],
    ("mall_categories", "category_id"): [
        ("mall_products", "category_id"),
        ("mall_categories", "parent_category_id"),
    ],
}

# Columns whose most common values must be in an allowed set; rare unexpected values are left to other checks.
COMMON_VALUE_CHECKS = [
    Check(
        table,
        column,
        checks.most_common_in,
        {"top": top_n, "values": allowed_values},
        severity=WARN,
    )
    for table, column, top_n, allowed_values in [
        ("mall_order_items", "quantity", 1, (1, 2, 3)),
        ("mall_orders", "order_status", 10, ORDER_STATUSES),
        ("mall_payments", "payment_method", 3, PAYMENT_METHODS),
    ]
]


def build_column_checks(now: datetime, status_severity: str = WARN) -> list[Check]:
    """Build the checks as of ``now``. Unknown statuses on recent orders warn by default; consider failing in production."""
    today = get_business_date(now)
    return [
        *(
            Check(table, column, check_fn)
            for table, column in IDENTIFIER_COLUMNS
            for check_fn in (checks.unique, checks.not_null)
        ),
        Check(
            "mall_customers",
            "status",
            checks.accepted_values,
            {"values": CUSTOMER_STATUSES},
        ),
        Check(
            "mall_payments",
            "payment_status",
            checks.accepted_values,
            {"values": PAYMENT_STATUSES},
        ),
        Check(
            "mall_orders",
            "order_status",
            checks.accepted_values,
            {"values": ORDER_STATUSES},
            where=col("order_date") >= today - 30 * DAY,
            severity=status_severity,
        ),
        Check("mall_orders", "order_date", checks.business_days, severity=WARN),
        Check(
            "mall_customers",
            "created_at",
            checks.row_age,
            {"now": now, "at_most": 6 * HOUR},
            severity=WARN,
        ),
        Check(
            "mall_orders",
            "order_date",
            checks.recent_data,
            {"as_of": today, "days": 365},
            severity=WARN,
        ),
    ]


def run_column_suite(
    mall: Mall, output: Store, now: datetime, status_severity: str = WARN
) -> DataFrame:
    """Run the suite, store each check's failing rows, then log and return the results."""
    audit = Audit(output)
    audit.log(audit.run(build_column_checks(now, status_severity), mall.current), now)
    return audit.latest_outcomes().select(
        "table_name",
        "column_name",
        "check_name",
        *alias_columns(failures="row_count"),
        "status",
    )


def common_values(
    mall: Mall, suite: Iterable[Check] = COMMON_VALUE_CHECKS
) -> DataFrame:
    """Report each checked column's most common values with their counts, an ``is_allowed`` flag and the check status."""

    def build_check_report(check: Check) -> DataFrame:
        top_values = checks.find_most_common_values(
            mall.current(check.table), check.column, check.arguments["top"]
        )
        is_allowed = col(check.column).isin(*check.arguments["values"])
        status = when(bool_and(is_allowed).over(Window.partitionBy()), PASS).otherwise(
            check.severity
        )
        return with_report_position(top_values, desc("row_count"), check.column).select(
            *alias_columns(table_name=lit(check.table), column_name=lit(check.column)),
            "position",
            *alias_columns(
                value=col(check.column).cast("string"), value_count="row_count"
            ),
            *alias_columns(is_allowed=is_allowed, status=status),
        )

    return union_all(map(build_check_report, suite))


def broken_references(mall: Mall) -> DataFrame:
    """Return foreign key values with no matching parent row, and the number of rows referencing each.

    Each table is scanned once for its primary key and all of its foreign keys. Values are pre-aggregated per
    column, so grouping by key collects only a few counts per key.
    """
    records_by_table = defaultdict(list)
    for (parent_table, parent_key), referrers in FOREIGN_KEYS.items():
        for table, column in [(parent_table, parent_key), *referrers]:
            referrer = (
                None
                if (table, column) == (parent_table, parent_key)
                else f"{table}.{column}"
            )
            records_by_table[table].append(
                {
                    "parent": lit(parent_table),
                    "id": column,
                    "referrer": lit(referrer).cast("string"),
                }
            )
    key_values = union_all(
        mall.current(table).select(explode_records(records))
        for table, records in records_by_table.items()
    )
    key_counts = (
        key_values.dropna(subset="id").groupBy("parent", "id", "referrer").count()
    )
    references_by_key = key_counts.groupBy("parent", "id").agg(
        *alias_columns(
            is_present=bool_or(col("referrer").isNull()),
            uses=collect_list(struct("referrer", "count")),
        )
    )
    referrer_parts = split("referrer", r"\.")
    orphaned_keys = references_by_key.filter(~col("is_present")).select(
        "id", inline("uses")
    )
    return orphaned_keys.select(
        *alias_columns(
            table_name=referrer_parts[0],
            column_name=referrer_parts[1],
            missing_id="id",
            row_count="count",
        )
    )
