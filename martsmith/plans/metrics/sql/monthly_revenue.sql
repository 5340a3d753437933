-- The order metrics per month.
-- uses: star_orders
SELECT date_trunc('month', order_date)::DATE AS metric_month, sum(total_amount)::DECIMAL(20, 2) AS revenue,
       count(*) AS order_count, avg(total_amount) AS avg_order_value,
       sum(total_amount) FILTER (order_status = 'delivered')::DECIMAL(20, 2) AS delivered_revenue
FROM star_orders GROUP BY ALL
