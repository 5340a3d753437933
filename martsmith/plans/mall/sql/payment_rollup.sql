-- Valid payments per order.
-- uses: staged_payments
SELECT order_id, count(*) AS payment_count, sum(payment_amount)::DECIMAL(20, 2) AS total_paid_amount,
       count(*) FILTER (payment_category = 'cash') AS cash_payment_count,
       max(payment_date) FILTER (is_completed) AS latest_completed_payment_date,
       bool_or(is_completed) AS has_completed_payment, bool_or(is_failed) AS has_failed_payment,
       bool_or(is_refunded) AS has_refunded_payment, min(payment_method) AS primary_payment_method
FROM staged_payments WHERE is_valid_record GROUP BY ALL
