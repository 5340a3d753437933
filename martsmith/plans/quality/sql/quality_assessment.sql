-- One verdict per measured record, then a score per measurement. The score is rounded in whole numbers.
-- uses: present_customers, present_products, staged_customers
WITH verdicts(table_name, quality_dimension, column_name, found) AS (VALUES
    ('mall_customers', 'completeness', 'customer_id', (SELECT list(customer_id NOTNULL) FROM present_customers)),
    ('mall_customers', 'completeness', 'email', (SELECT list(email NOTNULL) FROM present_customers)),
    ('mall_orders', 'completeness', 'order_id', (SELECT list(order_id NOTNULL) FROM mall_orders)),
    ('mall_orders', 'completeness', 'customer_id', (SELECT list(customer_id NOTNULL) FROM mall_orders)),
    ('mall_products', 'completeness', 'product_id', (SELECT list(product_id NOTNULL) FROM present_products)),
    ('mall_products', 'completeness', 'unit_price', (SELECT list(unit_price NOTNULL) FROM present_products)),
    ('mall_order_items', 'completeness', 'order_item_id', (SELECT list(order_item_id NOTNULL) FROM mall_order_items)),
    ('mall_order_items', 'completeness', 'order_id', (SELECT list(order_id NOTNULL) FROM mall_order_items)),
    ('mall_order_items', 'completeness', 'quantity', (SELECT list(quantity NOTNULL) FROM mall_order_items)),
    ('mall_order_items', 'completeness', 'line_total', (SELECT list(line_total NOTNULL) FROM mall_order_items)),
    ('mall_customers', 'validity', 'email', (SELECT list(contains(email, '@')) FROM present_customers)),
    ('mall_customers', 'validity', 'age', (SELECT list(age BETWEEN 0 AND 150) FROM staged_customers)),
    ('mall_products', 'validity', 'unit_price', (SELECT list(unit_price > 0) FROM present_products)),
    ('mall_order_items', 'validity', 'quantity', (SELECT list(quantity > 0) FROM mall_order_items)),
    ('mall_order_items', 'validity', 'line_total', (SELECT list(line_total > 0) FROM mall_order_items)),
    ('mall_orders', 'consistency', 'customer_id',
        (SELECT list(customer_id IN (SELECT customer_id FROM present_customers))
         FROM (SELECT DISTINCT customer_id FROM mall_orders))),
    ('mall_order_items', 'consistency', 'order_id',
        (SELECT list(order_id IN (SELECT order_id FROM mall_orders))
         FROM (SELECT DISTINCT order_id FROM mall_order_items))),
    ('mall_payments', 'consistency', 'payment_amount',
        (SELECT list(abs(payment_amount - total_amount) <= 0.01) FROM mall_payments JOIN mall_orders USING (order_id)))
),
counts(table_name, quality_dimension, column_name, total_records, quality_records) AS (
    SELECT * EXCLUDE (found), ifnull(list_count(found), 0), ifnull(len([x FOR x IN found IF x]), 0) FROM verdicts
    UNION ALL SELECT 'mall_customers', 'uniqueness', 'customer_id', count(customer_id), count(DISTINCT customer_id)
    FROM present_customers
    UNION ALL SELECT 'mall_customers', 'uniqueness', 'customer_name', count(*), count(DISTINCT customer_name)
    FROM present_customers
    UNION ALL SELECT 'mall_customers', 'uniqueness', 'email', count(email), count(DISTINCT email) FROM present_customers
    UNION ALL SELECT 'mall_orders', 'uniqueness', 'order_id', count(order_id), count(DISTINCT order_id) FROM mall_orders
    UNION ALL SELECT 'mall_products', 'uniqueness', 'product_id', count(product_id), count(DISTINCT product_id)
    FROM present_products
    UNION ALL SELECT 'mall_order_items', 'uniqueness', 'order_item_id', count(*), count(DISTINCT order_item_id)
    FROM mall_order_items
)
SELECT *, ((20000 * quality_records + total_records) // nullif(2 * total_records, 0) * 0.01)::DECIMAL(5, 2)
           AS quality_score,
       if(100 * quality_records >= nullif(total_records, 0)
              * CASE quality_dimension WHEN 'uniqueness' THEN 100 WHEN 'validity' THEN 90 ELSE 95 END,
          'PASS', 'FAIL') AS quality_status
FROM counts
