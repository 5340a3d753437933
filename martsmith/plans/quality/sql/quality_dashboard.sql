-- The table scores against the shipped impact list and the priorities that follow from it.
-- uses: table_scores
SELECT table_name, key_field, overall_quality_score, quality_grade, pass_rate, failed_assessments,
       CASE WHEN failed_assessments = 0 THEN '🟢 All Checks Passing'
            WHEN failed_assessments <= 2 THEN '🟡 Minor Issues' ELSE '🔴 Critical Issues' END AS status_indicator,
       business_impact, data_contamination, action_priority, execution_priority,
       row_number() OVER (ORDER BY execution_priority, -overall_quality_score NULLS LAST, table_name)::INT AS position
FROM table_scores JOIN (VALUES
    ('mall_customers', 'customer_id', 'HIGH', 'HIGH', 'URGENT_FIX', 1),
    ('mall_orders', 'order_date', 'HIGH', 'HIGH', 'URGENT_FIX', 1),
    ('mall_payments', 'payment_amount', 'HIGH', 'HIGH', 'URGENT_FIX', 1),
    ('mall_products', 'unit_price', 'MEDIUM', 'HIGH', 'IMPROVE', 3),
    ('mall_order_items', 'quantity', 'MEDIUM', 'HIGH', 'IMPROVE', 3),
    ('mall_customers', 'email', 'HIGH', 'LOW', 'MAINTAIN', 4)
) AS impact(table_name, key_field, business_impact, data_contamination, action_priority, execution_priority)
USING (table_name)
