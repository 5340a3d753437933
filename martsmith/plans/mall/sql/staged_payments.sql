-- Payments with their flags.
SELECT * EXCLUDE (gateway_response, created_at, updated_at),
       payment_status = 'completed' AS is_completed, payment_status = 'failed' AS is_failed,
       payment_status = 'refunded' AS is_refunded,
       if(payment_method = 'cash_on_delivery', 'cash', 'non_cash') AS payment_category,
       NOT (payment_amount < 0 OR is_completed AND payment_date IS NULL) AS is_valid_record
FROM mall_payments
