-- Totals per customer over each order's last readable row.
-- uses: loaded_orders
SELECT customer_id, count(*) AS order_count, sum(order_total)::BIGINT AS total_amount,
       min(ordered_at) AS first_order_at, max(ordered_at) AS last_order_at
FROM loaded_orders WHERE customer_id IS NOT NULL GROUP BY ALL
