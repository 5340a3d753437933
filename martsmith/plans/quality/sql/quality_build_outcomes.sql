-- The row count and status of each node of the quality build.
-- uses: customer_lifetime_value, product_profit, order_payment_status, quality_dashboard, contact_format_breaches
-- uses: value_range_breaches, duplicate_products, derived_value_mismatches, payment_state_conflicts
-- uses: unreconciled_orders, anomaly_report, operations_report
SELECT node, if(outcome = 'built', 'model', 'check') AS kind, row_count,
       if(kind = 'check' AND row_count = 0, 'pass', outcome) AS status
FROM (
    SELECT 'mall_customer_lifetime_value', count(*), 'built' FROM customer_lifetime_value
    UNION ALL SELECT 'mall_product_profit', count(*), 'built' FROM product_profit
    UNION ALL SELECT 'mall_order_payment_status', count(*), 'built' FROM order_payment_status
    UNION ALL SELECT 'quality_assessment', count(*), 'built' FROM quality_assessment
    UNION ALL SELECT 'quality_dashboard', count(*), 'built' FROM quality_dashboard
    UNION ALL SELECT 'check_contact_formats', count(*), 'warn' FROM contact_format_breaches
    UNION ALL SELECT 'check_value_ranges', count(*), 'warn' FROM value_range_breaches
    UNION ALL SELECT 'check_duplicate_products', count(*), 'fail' FROM duplicate_products
    UNION ALL SELECT 'check_derived_values', count(*), 'fail' FROM derived_value_mismatches
    UNION ALL SELECT 'check_payment_states', count(*), 'warn' FROM payment_state_conflicts
    UNION ALL SELECT 'check_payment_reconciliation', count(*), 'warn' FROM unreconciled_orders
    UNION ALL SELECT 'anomaly_report', count(*), 'warn' FROM anomaly_report
    UNION ALL SELECT 'operations_monitor', count(*), 'warn' FROM operations_report
) AS nodes(node, row_count, outcome)
