-- Both attempts of the gated build. The repairs leave products and orders without failures.
-- uses: present_customers, present_products, duplicate_products, deduplicated_products
WITH owned_orders AS (SELECT * FROM mall_orders SEMI JOIN present_customers USING (customer_id)),
sources(attempt, node, failures, row_count) AS (
    SELECT unnest([1, 2]), 'mall_customers', count(*) FILTER (n > 1), ifnull(sum(n), 0)::BIGINT
    FROM (SELECT count(*) AS n FROM present_customers GROUP BY email)
    UNION ALL SELECT unnest([1, 2]), 'mall_payments',
        count(DISTINCT payment_status) FILTER (payment_status NOT IN ('pending', 'completed', 'failed', 'refunded')),
        count(*)
    FROM mall_payments
    UNION ALL SELECT 1, 'mall_products', (SELECT count(*) FROM duplicate_products), count(*) FROM present_products
    UNION ALL SELECT 1, 'mall_orders', count(*) - (SELECT count(*) FROM owned_orders), count(*) FROM mall_orders
    UNION ALL SELECT 2, 'mall_products', 0, count(*) FROM deduplicated_products
    UNION ALL SELECT 2, 'mall_orders', 0, count(*) FROM owned_orders
),
-- Each mart has one row per row of the first source it needs.
marts(mart, needs) AS (VALUES
    ('mall_customer_lifetime_value', ['mall_customers', 'mall_orders', 'mall_payments']),
    ('mall_order_payment_status', ['mall_orders', 'mall_customers', 'mall_payments']),
    ('mall_product_profit', ['mall_products', 'mall_orders'])
),
nodes AS (
    SELECT attempt, node, if(failures > 0, 'fail', 'pass') AS status, failures, row_count FROM sources
    UNION ALL
    SELECT attempt, mart, if(max(failures) > 0, 'skipped', 'built'), NULL,
           if(max(failures) > 0, NULL, max(row_count) FILTER (node = needs[1]))
    FROM marts JOIN sources ON list_contains(needs, node) GROUP BY attempt, mart
)
SELECT * FROM nodes
WHERE attempt = 1 OR node IN (SELECT node FROM nodes WHERE attempt = 1 AND status IN ('fail', 'skipped'))
