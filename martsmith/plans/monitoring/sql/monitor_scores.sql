-- Each detection bucket against its series' training buckets.
-- uses: monitored_values
SELECT monitor, series, bucket_start, value AS metric_value, training_mean, training_stddev,
       (value - training_mean) / nullif(training_stddev, 0) AS z_score,
       (round(abs(z_score), 11) > sensitivity) IS TRUE AS is_anomaly
FROM monitored_values
JOIN (
    SELECT monitor, series, avg(value) AS training_mean, stddev_samp(value) AS training_stddev
    FROM monitored_values WHERE is_training GROUP BY ALL
) USING (monitor, series)
WHERE NOT is_training
