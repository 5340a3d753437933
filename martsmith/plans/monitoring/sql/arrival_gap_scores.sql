-- The seconds since the last new row at the end of each recent hour.
-- uses: monitor_scores
SELECT series[1] AS table_name, * EXCLUDE (monitor, series) FROM monitor_scores WHERE monitor = 'gaps'
