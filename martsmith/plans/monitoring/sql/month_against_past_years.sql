-- December 2024 against the other Decembers since the last day of 2022.
-- uses: order_days
SELECT 12 AS current_month, max(sales) FILTER (is_current)::DECIMAL(20, 2) AS current_sales,
       count(*) FILTER (NOT is_current) AS history_months, avg(sales) FILTER (NOT is_current) AS avg_monthly_sales,
       stddev_samp(sales) FILTER (NOT is_current) AS stddev_monthly_sales,
       (current_sales - avg_monthly_sales) / nullif(stddev_monthly_sales, 0) AS z_score,
       CASE WHEN abs(z_score) > 3 THEN if(z_score > 0, 'unusually_high_sales', 'unusually_low_sales') END
           AS anomaly_type
FROM (
    SELECT year(metric_date) = 2024 AS is_current, sum(amount) AS sales
    FROM order_days WHERE metric_date >= '2022-12-31' AND month(metric_date) = 12 GROUP BY year(metric_date)
)
