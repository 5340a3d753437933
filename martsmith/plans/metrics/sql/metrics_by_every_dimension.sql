-- The order metrics for each of six dimensions at each of four grains.
-- uses: star_orders
SELECT grain, dimension, date_trunc(grain, order_date)::DATE AS period_start, dimension_value,
       sum(total_amount)::DECIMAL(20, 2) AS revenue, count(*) AS order_count, avg(total_amount) AS avg_order_value
FROM (SELECT *, unnest(['week', 'month', 'quarter', 'year']) AS grain FROM star_orders)
UNPIVOT INCLUDE NULLS (dimension_value FOR dimension IN (
    order_status, order_size_segment, prefecture, region, customer_status, customer_tenure_segment))
GROUP BY ALL
