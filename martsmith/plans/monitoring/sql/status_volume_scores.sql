-- Recent row counts per status and payment method.
-- uses: monitor_scores
SELECT series[1] AS table_name, series[2] AS status, series[3] AS payment_method, * EXCLUDE (monitor, series)
FROM monitor_scores WHERE monitor = 'status'
