-- The rows, repeated keys and unresolved rows of each table of the star.
-- uses: declaration_failures
SELECT table_name, row_count, failures AS repeated_keys, unresolved_rows
FROM (
    SELECT 'metric_orders', count(*), count(*) FILTER (NOT has_customer) FROM star_orders
    UNION ALL SELECT 'metric_order_items', count(*), count(*) FILTER (NOT has_product) FROM star_lines
    UNION ALL SELECT 'metric_customers', count(*), 0 FROM star_customers
    UNION ALL SELECT 'metric_products', count(*), 0 FROM staged_products WHERE is_valid_record
) AS stored(table_name, row_count, unresolved_rows)
JOIN declaration_failures USING (table_name) WHERE role = 'primary'
