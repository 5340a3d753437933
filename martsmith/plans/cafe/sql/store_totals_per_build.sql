-- Totals per store of the builds that follow the odd deliveries, which also bring master data.
-- uses: orders_after_each_delivery
SELECT run AS batch_no, store_id AS location_id, count(*) AS order_count, sum(order_total)::BIGINT AS revenue,
       count(*) FILTER (has_food) AS food_orders, count(*) FILTER (has_drink) AS drink_orders,
       count(DISTINCT customer_id) FILTER (since <= run) AS known_customers
FROM orders_after_each_delivery
LEFT JOIN (SELECT id AS customer_id, min(batch_no) AS since FROM cafe_customers GROUP BY ALL) USING (customer_id)
WHERE run % 2 <> 0
GROUP BY ALL
