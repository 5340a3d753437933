-- The failures and status of each test of the deliveries.
-- uses: loaded_customers, loaded_orders, loaded_products
SELECT test_name, failures,
       CASE WHEN failures = 0 THEN 'pass'
            WHEN test_name = 'product_type_accepted' AND failures <= 5 THEN 'warn'
            ELSE 'fail' END AS status
FROM (VALUES
    ('unique_customers', (SELECT count(*) FROM (
        SELECT id FROM cafe_customers WHERE batch_no = (SELECT max(batch_no) FROM cafe_customers)
        GROUP BY id HAVING count(*) > 1))),
    ('unique_orders', (SELECT count(*) FROM (SELECT id FROM cafe_orders GROUP BY id HAVING count(*) > 1))),
    ('unique_order_items', (SELECT count(*) FROM (SELECT id FROM cafe_order_items GROUP BY id HAVING count(*) > 1))),
    ('unique_products', (SELECT count(*) FROM (SELECT sku FROM cafe_products GROUP BY sku HAVING count(*) > 1))),
    ('order_customer_exists',
        (SELECT count(customer_id) FROM loaded_orders ANTI JOIN loaded_customers USING (customer_id))),
    ('product_type_accepted',
        (SELECT count(DISTINCT product_type) FROM loaded_products WHERE product_type NOT IN ('food', 'beverage'))),
    ('total_equals_subtotal_plus_tax', (SELECT count(*) FROM loaded_orders WHERE order_total <> subtotal + tax_paid)),
    ('amounts_non_negative',
        (SELECT count(*) FROM loaded_orders WHERE subtotal < 0 OR tax_paid < 0 OR order_total < 0))
) AS tests(test_name, failures)
