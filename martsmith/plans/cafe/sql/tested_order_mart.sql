-- Orders with their priced lines, null without any, and their number among the customer's orders.
-- uses: loaded_orders, loaded_order_items, loaded_products
SELECT order_id, customer_id, store_id AS location_id, ordered_at, subtotal, tax_paid, order_total,
       priced AS order_items_subtotal, lines AS count_order_items,
       food AS count_food_items, drinks AS count_drink_items,
       food > 0 AS is_food_order, drinks > 0 AS is_drink_order,
       count(*) OVER (PARTITION BY customer_id ORDER BY ordered_at, order_id) AS customer_order_number
FROM loaded_orders
LEFT JOIN (
    SELECT order_id, sum(price)::BIGINT AS priced, count(*) AS lines,
           count(*) FILTER (product_type = 'food') AS food, count(*) FILTER (product_type = 'beverage') AS drinks
    FROM loaded_order_items LEFT JOIN loaded_products USING (sku)
    GROUP BY ALL
) USING (order_id)
