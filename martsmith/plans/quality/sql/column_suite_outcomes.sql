-- The failures and status of each declared column test.
-- uses: present_customers, present_products
WITH identifiers(table_name, column_name, found) AS (VALUES
    ('mall_customers', 'customer_id', (SELECT list(customer_id::VARCHAR) FROM present_customers)),
    ('mall_customers', 'email', (SELECT list(email) FROM present_customers)),
    ('mall_products', 'product_id', (SELECT list(product_id::VARCHAR) FROM present_products)),
    ('mall_orders', 'order_id', (SELECT list(order_id::VARCHAR) FROM mall_orders)),
    ('mall_order_items', 'order_item_id', (SELECT list(order_item_id::VARCHAR) FROM mall_order_items)),
    ('mall_payments', 'payment_id', (SELECT list(payment_id::VARCHAR) FROM mall_payments))
),
tallies AS (
    SELECT table_name, column_name, value, n FROM identifiers LEFT JOIN (
        SELECT *, count(*) AS n FROM (SELECT table_name, column_name, unnest(found) AS value FROM identifiers)
        GROUP BY ALL
    ) USING (table_name, column_name)
),
results(table_name, column_name, check_name, failures, severity) AS (
    SELECT table_name, column_name, 'unique', count(value) FILTER (n > 1), 'fail' FROM tallies GROUP BY 1, 2
    UNION ALL SELECT table_name, column_name, 'not_null', ifnull(max(n) FILTER (value IS NULL), 0), 'fail'
    FROM tallies GROUP BY 1, 2
    UNION ALL SELECT 'mall_customers', 'status', 'accepted_values', count(DISTINCT status), 'fail'
    FROM present_customers WHERE status NOT IN ('active', 'inactive', 'suspended')
    UNION ALL SELECT 'mall_payments', 'payment_status', 'accepted_values', count(DISTINCT payment_status), 'fail'
    FROM mall_payments WHERE payment_status NOT IN ('pending', 'completed', 'failed', 'refunded')
    UNION ALL SELECT 'mall_orders', 'order_status', 'accepted_values', count(DISTINCT order_status), 'warn'
    FROM mall_orders WHERE order_date >= '2024-12-01'
        AND order_status NOT IN ('pending', 'processing', 'shipped', 'delivered', 'cancelled', 'refunded')
    UNION ALL SELECT 'mall_orders', 'order_date', 'business_days', count(*), 'warn'
    FROM mall_orders WHERE isodow(order_date) > 5
    UNION ALL SELECT 'mall_customers', 'created_at', 'row_age', count(*), 'warn'
    FROM present_customers WHERE created_at < TIMESTAMPTZ '2024-12-31 18:00:00+00'
    UNION ALL SELECT 'mall_orders', 'order_date', 'recent_data', (count(*) = 0)::BIGINT, 'warn'
    FROM mall_orders WHERE year(order_date) = 2024
)
SELECT * EXCLUDE (severity), if(failures = 0, 'pass', severity) AS status FROM results
