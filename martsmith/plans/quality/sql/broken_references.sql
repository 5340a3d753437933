-- Foreign key values without a present row.
-- uses: present_customers, present_addresses, present_products
WITH pointers(table_name, column_name, target, missing_id) AS (
    SELECT 'mall_orders', 'customer_id', 'customer', customer_id FROM mall_orders
    UNION ALL SELECT 'mall_addresses', 'customer_id', 'customer', customer_id FROM present_addresses
    UNION ALL SELECT 'mall_orders', 'shipping_address_id', 'address', shipping_address_id FROM mall_orders
    UNION ALL SELECT 'mall_orders', 'billing_address_id', 'address', billing_address_id FROM mall_orders
    UNION ALL SELECT 'mall_order_items', 'order_id', 'order', order_id FROM mall_order_items
    UNION ALL SELECT 'mall_payments', 'order_id', 'order', order_id FROM mall_payments
    UNION ALL SELECT 'mall_shipments', 'order_id', 'order', order_id FROM mall_shipments
    UNION ALL SELECT 'mall_order_items', 'product_id', 'product', product_id FROM mall_order_items
    UNION ALL SELECT 'mall_products', 'category_id', 'category', category_id FROM present_products
    UNION ALL SELECT 'mall_categories', 'parent_category_id', 'category', parent_category_id FROM mall_categories
),
targets(target, missing_id) AS (
    SELECT 'customer', customer_id FROM present_customers
    UNION ALL SELECT 'address', address_id FROM present_addresses
    UNION ALL SELECT 'order', order_id FROM mall_orders
    UNION ALL SELECT 'product', product_id FROM present_products
    UNION ALL SELECT 'category', category_id FROM mall_categories
)
SELECT table_name, column_name, missing_id, count(*) AS row_count
FROM pointers ANTI JOIN targets USING (target, missing_id) WHERE missing_id IS NOT NULL GROUP BY ALL
