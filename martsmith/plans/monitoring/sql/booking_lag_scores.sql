-- The longest booking delay of each recent hour.
-- uses: monitor_scores
SELECT * EXCLUDE (monitor, series) FROM monitor_scores WHERE monitor = 'lag'
