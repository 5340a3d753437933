-- Lifetime totals per customer in currency units, 0 without orders.
-- uses: loaded_customers, starter_order_mart
SELECT customer_id, customer_name,
       min(ordered_at) AS first_order_date, max(ordered_at) AS most_recent_order_date,
       count(order_id) AS number_of_orders,
       coalesce(sum(order_total), 0)::DECIMAL(20, 2) AS customer_lifetime_value,
       coalesce(sum(item_count), 0)::BIGINT AS total_items_ordered,
       coalesce(sum(food_count), 0)::BIGINT AS food_items,
       coalesce(sum(beverage_count), 0)::BIGINT AS beverage_items
FROM loaded_customers LEFT JOIN starter_order_mart USING (customer_id)
GROUP BY ALL
