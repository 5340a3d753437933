-- The number and value of orders per order date.
SELECT order_date AS metric_date, count(*) AS orders, sum(total_amount)::DECIMAL(20, 2) AS amount
FROM mall_orders GROUP BY ALL
