-- Each day against the six order days before it.
-- uses: order_days
SELECT metric_date, orders AS daily_count,
       avg(orders) OVER (ORDER BY metric_date ROWS 6 PRECEDING EXCLUDE CURRENT ROW) AS avg_previous_6_days,
       CASE WHEN orders / avg_previous_6_days < 0.5 THEN 'VOLUME_DROP'
            WHEN orders / avg_previous_6_days > 2 THEN 'VOLUME_SPIKE' ELSE 'NORMAL' END AS anomaly_status
FROM order_days
