-- The four kinds of order anomalies in one list.
-- uses: amount_outliers, daily_value_changes, weekday_volume
SELECT 'STATISTICAL_OUTLIER' AS anomaly_type, metric_name, row_id::VARCHAR AS entity_id, value::DOUBLE AS metric_value,
       z_score AS anomaly_score, if(z_score > 5, 'CRITICAL', 'MEDIUM') AS severity_level
FROM amount_outliers WHERE metric_name = 'order_amount'
UNION ALL
SELECT 'FRESHNESS_VIOLATION', 'data_freshness', 'mall_orders', hours, NULL, if(hours > 12, 'CRITICAL', 'MEDIUM')
FROM (SELECT 24 * (DATE '2025-01-01' - max(order_date)) AS hours FROM mall_orders) WHERE hours > 6
UNION ALL
SELECT 'DAILY_ANOMALY', 'daily_volume', metric_date::VARCHAR, daily_value, percent_change,
       if(abs(daily_value - previous_day_value) > previous_day_value, 'HIGH', 'MEDIUM')
FROM daily_value_changes
UNION ALL
SELECT 'SEASONAL_ANOMALY', 'weekly_pattern', metric_date::VARCHAR, daily_value, z_score,
       if(round(z_score, 11) > 3, 'HIGH', 'MEDIUM')
FROM weekday_volume
