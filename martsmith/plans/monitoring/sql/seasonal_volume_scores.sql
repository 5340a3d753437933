-- The last day's hourly order counts.
-- uses: monitor_scores
SELECT * EXCLUDE (monitor, series) FROM monitor_scores WHERE monitor = 'seasonal'
