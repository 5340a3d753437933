-- Lifetime totals per customer in cents, null without orders.
-- uses: loaded_customers, loaded_orders
SELECT customer_id, customer_name, nullif(count(order_id), 0) AS count_lifetime_orders,
       min(ordered_at) AS first_ordered_at, max(ordered_at) AS last_ordered_at,
       sum(subtotal)::BIGINT AS lifetime_spend_pretax, sum(tax_paid)::BIGINT AS lifetime_tax_paid,
       sum(order_total)::BIGINT AS lifetime_spend,
       if(count(order_id) > 1, 'returning', 'new') AS customer_type
FROM loaded_customers LEFT JOIN loaded_orders USING (customer_id)
GROUP BY ALL
