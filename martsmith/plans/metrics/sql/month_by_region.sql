-- Revenue per month and present region.
-- uses: star_orders
SELECT date_trunc('month', order_date)::DATE AS metric_month, region, sum(total_amount)::DECIMAL(20, 2) AS revenue,
       row_number() OVER (ORDER BY metric_month, region NULLS LAST)::INT AS position
FROM star_orders GROUP BY metric_month, region
