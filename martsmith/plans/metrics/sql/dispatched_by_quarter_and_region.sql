-- Order and line metrics of shipped and delivered orders.
-- uses: star_orders, star_lines
SELECT date_trunc('quarter', order_date)::DATE AS period_start, region, sum(total_amount)::DECIMAL(20, 2) AS revenue,
       count(*) AS order_count, avg(total_amount) AS avg_order_value, sum(amount)::DECIMAL(20, 2) AS item_revenue,
       sum(units)::BIGINT AS items_sold
FROM star_orders
LEFT JOIN (SELECT order_id, sum(line_total) AS amount, sum(quantity) AS units FROM star_lines GROUP BY ALL)
    USING (order_id)
WHERE order_status IN ('shipped', 'delivered') GROUP BY ALL
