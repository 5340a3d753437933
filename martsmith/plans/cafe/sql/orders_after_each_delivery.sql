-- The loaded orders with their line counts, as they stood after each delivery (the run).
-- uses: readable_orders, loaded_products
WITH runs AS (SELECT DISTINCT batch_no AS run FROM cafe_orders),
orders_then AS (
    SELECT DISTINCT ON (run, order_id) * FROM runs JOIN readable_orders ON batch_no <= run
    ORDER BY run, order_id, batch_no DESC
),
lines_then AS (
    SELECT DISTINCT ON (run, id) * FROM runs JOIN cafe_order_items ON batch_no <= run ORDER BY run, id, batch_no DESC
)
SELECT run, order_id, customer_id, store_id, order_total, count(id) AS lines,
       bool_or(product_type = 'food') AS has_food, bool_or(product_type = 'beverage') AS has_drink
FROM orders_then LEFT JOIN lines_then USING (run, order_id) LEFT JOIN loaded_products USING (sku)
GROUP BY ALL
