-- Every monitor's value per series and bucket. A series is named by a list of labels.
-- uses: recent_buckets, present_customers, present_products
WITH customers AS (SELECT *, timezone('UTC', registration_date::TIMESTAMP) AS registered_at FROM present_customers),
events(table_name, unit, status, method, happened_at) AS (
    SELECT 'mall_customers', 'day', status, NULL, registered_at FROM customers
    UNION ALL SELECT 'mall_products', 'day', NULL, NULL, created_at FROM present_products
    UNION ALL SELECT 'mall_orders', 'hour', order_status, NULL, created_at FROM mall_orders
    UNION ALL SELECT 'mall_payments', 'hour', payment_status, payment_method, created_at FROM mall_payments
),
placed AS (
    SELECT * FROM events JOIN recent_buckets USING (unit) WHERE happened_at >= bucket_start AND happened_at < bucket_end
),
cells(table_name, column_name, happened_at, text, number) AS (
    SELECT 'mall_customers', unnest(['customer_name', 'email', 'phone', 'status']), registered_at,
           unnest([customer_name, email, phone, status]), NULL
    FROM customers
    UNION ALL
    SELECT 'mall_products', unnest(['unit_price', 'cost', 'stock_quantity']), created_at,
           NULL, unnest([unit_price, cost, stock_quantity])
    FROM present_products
),
watched_columns AS (
    SELECT table_name, column_name, unnest(metrics) AS metric
    FROM (
        SELECT 'mall_customers', unnest(['customer_name', 'email', 'phone', 'status']),
               ['null_count', 'missing_count', 'min_length', 'max_length']
        UNION ALL SELECT 'mall_products', unnest(['unit_price', 'cost', 'stock_quantity']),
               ['null_count', 'zero_count', 'negative_count']
    ) AS declared(table_name, column_name, metrics)
)
SELECT 'volume' AS monitor, [name] AS series, bucket_start, back > 2 AS is_training, sensitivity,
       (SELECT count(*) FROM placed p WHERE table_name = name AND p.back = b.back)::DOUBLE AS value
FROM (VALUES ('mall_customers', 'day', 3), ('mall_products', 'day', 3), ('mall_payments', 'hour', 2))
    AS watched(name, unit, sensitivity)
JOIN recent_buckets b USING (unit) WHERE back <= 338
UNION ALL
SELECT 'seasonal', [hour(timezone('UTC', bucket_start))::VARCHAR], bucket_start, back > 24, 2.5,
       (SELECT count(*) FROM placed p WHERE table_name = 'mall_orders' AND p.back = b.back)
FROM recent_buckets b WHERE unit = 'hour' AND back <= 192
UNION ALL
SELECT 'status', series, bucket_start, back > if(unit = 'day', 2, 48), 3, ifnull(n, 0)
FROM (
    SELECT DISTINCT [table_name, status, method] AS series, unit FROM placed
    WHERE table_name IN ('mall_customers', 'mall_payments')
       OR status IN ('pending', 'processing', 'shipped', 'delivered')
)
JOIN recent_buckets USING (unit)
LEFT JOIN (SELECT [table_name, status, method] AS series, back, count(*) AS n FROM placed GROUP BY ALL)
    USING (series, back)
UNION ALL
SELECT 'columns', [w.table_name, w.column_name, metric], bucket_start, back > 2, 3,
       CASE metric WHEN 'null_count' THEN count(happened_at) - count(text) - count(number)
                   WHEN 'missing_count' THEN count(happened_at) - count(nullif(trim(text), ''))
                   WHEN 'min_length' THEN min(length(text)) WHEN 'max_length' THEN max(length(text))
                   WHEN 'zero_count' THEN count(*) FILTER (number = 0) ELSE count(*) FILTER (number < 0) END
FROM watched_columns w JOIN recent_buckets ON unit = 'day'
LEFT JOIN cells c ON c.table_name = w.table_name AND c.column_name = w.column_name
    AND happened_at >= bucket_start AND happened_at < bucket_end
GROUP BY w.table_name, w.column_name, metric, bucket_start, back
UNION ALL
SELECT 'gaps', ['mall_orders'], bucket_start, back > 48, 3,
       (epoch_us(bucket_end) - (SELECT epoch_us(max(created_at)) FROM mall_orders WHERE created_at < bucket_end)) / 1e6
FROM recent_buckets WHERE unit = 'hour'
UNION ALL
SELECT 'gaps', ['mall_customers'], bucket_start, back > 48, 3,
       (epoch_us(bucket_end) - (SELECT epoch_us(max(created_at)) FROM customers WHERE created_at < bucket_end)) / 1e6
FROM recent_buckets WHERE unit = 'hour'
UNION ALL
SELECT 'lag', [], bucket_start, back > 48, 3,
       (SELECT max(epoch_us(created_at) - epoch_us(payment_date::TIMESTAMP)) / 3600e6 FROM mall_payments
        WHERE created_at >= bucket_start AND created_at < bucket_end)
FROM recent_buckets WHERE unit = 'hour'
