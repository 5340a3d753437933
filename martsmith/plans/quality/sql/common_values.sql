-- The most common values of three columns, and whether they all lie in the allowed sets.
SELECT *, if(bool_and(is_allowed) OVER (PARTITION BY table_name), 'pass', 'warn') AS status
FROM (
    SELECT 'mall_order_items' AS table_name, 'quantity' AS column_name,
           row_number() OVER (ORDER BY count(*) DESC, quantity)::INT AS "position",
           quantity::VARCHAR AS value, count(*) AS value_count, quantity IN (1, 2, 3) AS is_allowed
    FROM mall_order_items WHERE quantity IS NOT NULL GROUP BY quantity QUALIFY "position" <= 1
    UNION ALL
    SELECT 'mall_orders', 'order_status', row_number() OVER (ORDER BY count(*) DESC, order_status)::INT AS place,
           order_status, count(*),
           order_status IN ('pending', 'processing', 'shipped', 'delivered', 'cancelled', 'refunded')
    FROM mall_orders WHERE order_status IS NOT NULL GROUP BY order_status QUALIFY place <= 10
    UNION ALL
    SELECT 'mall_payments', 'payment_method', row_number() OVER (ORDER BY count(*) DESC, payment_method)::INT AS place,
           payment_method, count(*),
           payment_method IN ('credit_card', 'bank_transfer', 'cash_on_delivery', 'digital_wallet')
    FROM mall_payments WHERE payment_method IS NOT NULL GROUP BY payment_method QUALIFY place <= 3
)
