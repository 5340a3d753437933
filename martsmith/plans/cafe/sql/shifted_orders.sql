-- Readable orders moved 1948 days on, cut to milliseconds and stamped with the run time.
-- uses: readable_orders
SELECT order_id, customer_id,
       timezone('UTC', date_trunc('millisecond', timezone('UTC', ordered_at)) + INTERVAL 1948 DAY) AS ordered_at,
       store_id, subtotal, tax_paid, order_total, TIMESTAMPTZ '2024-12-31 23:00:00+00' AS loaded_at
FROM readable_orders
