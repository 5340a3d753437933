-- Days beyond two standard deviations from their weekday's mean.
-- uses: order_days
SELECT metric_date, dayofweek(metric_date)::INT AS day_of_week, orders AS daily_value,
       avg(orders) OVER weekday AS expected_value,
       abs(orders - expected_value) / nullif(stddev_samp(orders) OVER weekday, 0) AS z_score
FROM order_days WINDOW weekday AS (PARTITION BY dayofweek(metric_date)) QUALIFY round(z_score, 11) > 2
