"""Compare each exact-result query with its SQL definition run in DuckDB, checking columns, types and all rows."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import pytest

from martsmith.definitions import build_definition_sql
from martsmith.plans.cafe import queries as cafe
from martsmith.plans.lake import queries as lake
from martsmith.plans.mall import queries as mall
from martsmith.plans.metrics import queries as metrics
from martsmith.plans.monitoring import queries as monitoring
from martsmith.plans.quality import queries as quality
from martsmith.streaming import queries as streaming
from tests.comparison import assert_results_equal, run_sql

QUERY_BY_DEFINITION = {
    "loaded_orders": cafe.source_load,
    "shifted_orders": cafe.raw_ingest,
    "starter_customer_mart": cafe.starter_build,
    "starter_order_mart": cafe.order_item_counts,
    "tested_customer_mart": cafe.tested_build,
    "tested_order_mart": cafe.orders_mart,
    "data_test_results": cafe.source_tests,
    "totals_per_refresh": cafe.scheduled_refresh,
    "store_totals_per_build": cafe.refresh_on_arrival,
    "misfiled_skus": cafe.code_prefixes,
    "delivery_accounting": lake.late_rows,
    "load_counts": mall.source_load,
    "warehouse_totals": mall.warehouse_build,
    "customer_history": mall.customer_history,
    "product_history": mall.product_history,
    "category_paths": mall.category_paths,
    "calendar_coverage": mall.calendar_coverage,
    "staged_customers": mall.stage_customers,
    "staged_addresses": mall.stage_addresses,
    "staged_categories": mall.stage_categories,
    "staged_suppliers": mall.stage_suppliers,
    "staged_products": mall.stage_products,
    "staged_orders": mall.stage_orders,
    "staged_order_items": mall.stage_order_items,
    "staged_payments": mall.stage_payments,
    "staged_shipments": mall.stage_shipments,
    "customer_default_address": mall.customer_default_address,
    "payment_rollup": mall.payment_rollup,
    "shipment_rollup": mall.shipment_rollup,
    "order_fact": mall.order_fact,
    "order_item_fact": mall.order_item_fact,
    "sales_wide": mall.sales_wide,
    "daily_sales": mall.daily_sales,
    "calendar_sales": mall.calendar_sales,
    "product_performance": mall.product_performance,
    "customer_segments": mall.customer_segments,
    "order_processing": mall.order_processing,
    "customer_lifetime_value": mall.customer_lifetime_value,
    "product_profit": mall.product_profit,
    "order_payment_status": mall.order_payment_status,
    "region_then_and_now": mall.region_then_and_now,
    "category_sales_rollup": mall.category_sales_rollup,
    "deduplicated_products": mall.product_dedup,
    "quality_build_outcomes": quality.quality_build,
    "gated_build_attempts": quality.gated_build_retry,
    "quality_assessment": quality.quality_assessment,
    "table_scores": quality.table_scores,
    "quality_dashboard": quality.quality_dashboard,
    "column_suite_outcomes": quality.column_suite,
    "broken_references": quality.references,
    "foreign_billing_addresses": quality.foreign_billing_addresses,
    "duplicate_products": quality.duplicate_products,
    "contact_format_breaches": quality.contact_formats,
    "value_range_breaches": quality.value_ranges,
    "distribution_statistics": quality.distributions,
    "subtotal_mismatches": quality.order_subtotals,
    "derived_value_mismatches": quality.derived_values,
    "payment_state_conflicts": quality.payment_states,
    "unreconciled_orders": quality.payment_reconciliation,
    "amount_outliers": quality.outliers,
    "source_freshness": monitoring.source_freshness,
    "anomaly_report": monitoring.anomaly_report,
    "operations_report": monitoring.operations_report,
    "daily_value_changes": monitoring.daily_change,
    "weekday_volume": monitoring.weekday_volume,
    "trailing_volume": monitoring.trailing_volume,
    "night_share": monitoring.night_orders,
    "month_against_past_years": monitoring.month_seasonal,
    "volume_scores": monitoring.volume,
    "seasonal_volume_scores": monitoring.seasonal_volume,
    "status_volume_scores": monitoring.dimension_volume,
    "column_metric_scores": monitoring.column_metrics,
    "arrival_gap_scores": monitoring.arrival_gaps,
    "booking_lag_scores": monitoring.event_lag,
    "star_counts": metrics.metrics_build,
    "stock_history": mall.stock_history,
    "inventory_status": mall.inventory_status,
    "version_timeline": mall.version_timeline,
    "common_values": quality.most_common_values,
    "declaration_failures": metrics.validation,
    "monthly_revenue": metrics.monthly_revenue,
    "revenue_by_tenure": metrics.revenue_by_tenure,
    "month_by_region": metrics.month_by_region,
    "top_categories": metrics.top_categories,
    "metrics_by_every_dimension": metrics.request_batch,
    "dispatched_by_quarter_and_region": metrics.adhoc,
    "profit_by_category": metrics.profit_by_category,
    "top_customers": metrics.top_customers,
    "ingested_orders": streaming.orders_ingest,
    "corrected_customer_totals": streaming.customer_summary,
    "hourly_orders": streaming.hourly_orders,
    "payment_alerts": streaming.payment_mismatches,
}


@pytest.fixture(scope="module", params=["medium_data", "awkward_data", "empty_data"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def results(request, spark, data_dir):
    """Run the selected queries concurrently, since a single query on these small tables leaves most cores idle."""
    selected = {
        item.callspec.params["name"]
        for item in request.session.items
        if item.function is test_matches
    }
    pool = ThreadPoolExecutor(4)
    yield {
        name: pool.submit(lambda query: query(spark, data_dir).toArrow(), query)
        for name, query in QUERY_BY_DEFINITION.items()
        if name in selected
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", QUERY_BY_DEFINITION)
def test_matches(results, data_dir, name):
    assert_results_equal(
        results[name].result(), run_sql(build_definition_sql(name), data_dir)
    )


def test_assert_results_equal_detects_mismatches(frame):
    base_df = frame("n int, x double", (1, 0.5), (2, None))
    assert_results_equal(base_df, frame("n int, x double", (2, None), (1, 0.5 + 1e-13)))
    for mismatched_df in (
        frame("n bigint, x double", (1, 0.5), (2, None)),
        frame("n int, x double", (1, 0.5), (2, 0.0)),
        frame("n int, x double", (1, 0.5001), (2, None)),
        frame("n int, x double", (1, 0.5), (2, None), (2, None)),
    ):
        with pytest.raises(AssertionError):
            assert_results_equal(base_df, mismatched_df)
