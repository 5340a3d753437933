-- Recent row counts per table.
-- uses: monitor_scores
SELECT series[1] AS table_name, * EXCLUDE (monitor, series) FROM monitor_scores WHERE monitor = 'volume'
