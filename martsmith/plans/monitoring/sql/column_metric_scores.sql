-- Recent metrics per column.
-- uses: monitor_scores
SELECT series[1] AS table_name, series[2] AS column_name, series[3] AS metric_name, * EXCLUDE (monitor, series)
FROM monitor_scores WHERE monitor = 'columns'
