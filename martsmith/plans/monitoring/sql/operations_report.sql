-- The operational issues of 2024-12-31.
-- uses: source_freshness, order_days, payment_alerts, present_customers, present_products
SELECT issue_type, detail, value::DOUBLE AS metric_value, if(value > critical, 'CRITICAL', 'WARNING') AS severity
FROM (
    SELECT 'FRESHNESS_VIOLATION', table_name, hours_old, 12, 24
    FROM source_freshness WHERE table_name <> 'mall_order_items'
    UNION ALL SELECT 'BUSINESS_RULE_VIOLATION', 'negative_amounts', count(*), 0, 0
    FROM mall_orders WHERE total_amount < 0
    UNION ALL SELECT 'BUSINESS_RULE_VIOLATION', 'future_orders', count(*), 0, 0
    FROM mall_orders WHERE order_date > '2024-12-31'
    UNION ALL SELECT 'BUSINESS_RULE_VIOLATION', 'excessive_order_amounts', count(*), 0, 0
    FROM mall_orders WHERE total_amount > 1000000
    UNION ALL SELECT 'BUSINESS_RULE_VIOLATION', 'payment_amount_mismatch', count(*), 0, 0 FROM payment_alerts
    UNION ALL SELECT 'QUALITY_DEGRADATION', 'customer_email_nulls', avg(if(email IS NULL, 100, 0)), 5, 10
    FROM present_customers
    UNION ALL SELECT 'QUALITY_DEGRADATION', 'product_price_nulls', avg(if(unit_price IS NULL, 100, 0)), 5, 10
    FROM present_products
) AS measured(issue_type, detail, value, warning, critical)
WHERE value > warning
UNION ALL
SELECT 'VOLUME_ANOMALY', 'daily_orders', yesterday, if(yesterday < usual, 'CRITICAL', 'WARNING')
FROM (
    SELECT max(orders) FILTER (metric_date = '2024-12-30') AS yesterday,
           avg(orders) FILTER (metric_date BETWEEN '2024-12-24' AND '2024-12-29') AS usual
    FROM order_days
)
WHERE yesterday / usual NOT BETWEEN 0.5 AND 2
