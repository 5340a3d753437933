-- Completed payments that miss their order's total.
SELECT payment_id, order_id, customer_id, payment_amount, total_amount,
       (payment_amount - total_amount)::DECIMAL(15, 2) AS difference
FROM mall_payments JOIN mall_orders USING (order_id)
WHERE payment_status = 'completed' AND abs(difference) > 0.01
