-- Orders in currency units with their lines counted by sku prefix.
-- uses: loaded_orders, loaded_order_items
SELECT order_id, customer_id, ordered_at,
       (subtotal * 0.01)::DECIMAL(12, 2) AS subtotal,
       (tax_paid * 0.01)::DECIMAL(12, 2) AS tax_paid,
       (order_total * 0.01)::DECIMAL(12, 2) AS order_total,
       count(id) AS item_count,
       count(*) FILTER (starts_with(sku, 'FOD-')) AS food_count,
       count(*) FILTER (starts_with(sku, 'BEV-')) AS beverage_count
FROM loaded_orders LEFT JOIN loaded_order_items USING (order_id)
GROUP BY ALL
