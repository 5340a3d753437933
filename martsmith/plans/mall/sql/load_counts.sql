-- How many rows of each source break one of its constraints.
-- uses: present_customers, present_addresses, present_products
WITH verdicts(table_name, broken) AS (
    SELECT 'mall_customers', count(*) OVER (PARTITION BY email) > 1 FROM present_customers
    UNION ALL SELECT 'mall_addresses', false FROM present_addresses
    UNION ALL SELECT 'mall_categories', count(*) OVER (PARTITION BY category_code) > 1 FROM mall_categories
    UNION ALL SELECT 'mall_products',
        unit_price < 0 OR quantity_reserved < 0 OR quantity_reserved > stock_quantity
        OR count(*) OVER (PARTITION BY product_code) > 1 OR count(*) OVER (PARTITION BY sku) > 1
    FROM present_products
    UNION ALL SELECT 'mall_orders',
        subtotal < 0 OR tax_amount < 0 OR shipping_fee < 0 OR total_amount <> subtotal + tax_amount + shipping_fee
        OR count(*) OVER (PARTITION BY order_number) > 1
    FROM mall_orders
    UNION ALL SELECT 'mall_order_items', quantity <= 0 OR unit_price < 0 OR line_total <> quantity * unit_price
    FROM mall_order_items
    UNION ALL SELECT 'mall_payments', payment_amount < 0 FROM mall_payments
    UNION ALL SELECT 'mall_shipments', shipped_date > estimated_delivery_date OR shipped_date > actual_delivery_date
    FROM mall_shipments
)
SELECT name AS table_name, count(table_name) AS rows_read,
       count(table_name) FILTER (broken IS NOT TRUE) AS rows_loaded, count(*) FILTER (broken) AS rows_quarantined
FROM unnest(['mall_customers', 'mall_addresses', 'mall_categories', 'mall_products', 'mall_orders',
             'mall_order_items', 'mall_payments', 'mall_shipments']) AS sources(name)
LEFT JOIN verdicts ON table_name = name
GROUP BY name
