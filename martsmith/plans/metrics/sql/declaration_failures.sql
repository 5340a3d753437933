-- Surplus keys and rows that point at nothing, per table and entity.
-- uses: star_customers, star_orders, star_lines, staged_products
SELECT * FROM (
    SELECT 'metric_customers', 'customer', 'primary', count(*) - count(DISTINCT customer_id) FROM star_customers
    UNION ALL SELECT 'metric_products', 'product', 'primary', count(*) - count(DISTINCT product_id) FROM staged_products
    UNION ALL SELECT 'metric_orders', 'order', 'primary', count(*) - count(DISTINCT order_id) FROM star_orders
    UNION ALL SELECT 'metric_order_items', 'order_item', 'primary', count(*) - count(DISTINCT order_item_id)
    FROM star_lines
    UNION ALL SELECT 'metric_orders', 'customer', 'foreign', count(*) FROM star_orders WHERE NOT has_customer
    UNION ALL SELECT 'metric_order_items', 'order', 'foreign', count(*)
    FROM star_lines ANTI JOIN star_orders USING (order_id)
    UNION ALL SELECT 'metric_order_items', 'product', 'foreign', count(*) FROM star_lines WHERE NOT has_product
    UNION ALL SELECT 'metric_order_items', 'customer', 'foreign', count(*) FROM star_lines WHERE NOT has_customer
) AS tested(table_name, entity, role, failures)
