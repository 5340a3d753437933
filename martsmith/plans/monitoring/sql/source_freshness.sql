-- The age of each source at the start of 2025.
-- uses: present_customers
SELECT table_name, latest_at,
       (epoch_us(TIMESTAMPTZ '2025-01-01 00:00:00+00') - epoch_us(latest_at)) / 3600e6 AS hours_old,
       CASE WHEN hours_old <= warn_after THEN 'pass' WHEN hours_old <= error_after THEN 'warn' ELSE 'error' END
           AS status
FROM (
    SELECT 'mall_customers', max(updated_at), 24, 48 FROM present_customers
    UNION ALL SELECT 'mall_orders', max(updated_at), 2, 4 FROM mall_orders
    UNION ALL SELECT 'mall_order_items', max(created_at), 2, 4 FROM mall_order_items
    UNION ALL SELECT 'mall_payments', max(updated_at), 3, 6 FROM mall_payments
) AS sources(table_name, latest_at, warn_after, error_after)
