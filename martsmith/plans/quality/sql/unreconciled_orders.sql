-- Standing orders whose completed payments don't add up to their total.
SELECT *, (order_total - completed_payments_total)::DECIMAL(20, 2) AS amount_difference,
       if(completed_payment_count = 0, 'NO_PAYMENT', if(amount_difference > 0, 'UNDERPAID', 'OVERPAID'))
           AS payment_status_analysis
FROM (
    SELECT o.order_id, customer_id, total_amount AS order_total,
           ifnull(sum(payment_amount), 0)::DECIMAL(20, 2) AS completed_payments_total,
           count(payment_id) AS completed_payment_count
    FROM mall_orders o LEFT JOIN mall_payments p ON p.order_id = o.order_id AND payment_status = 'completed'
    WHERE total_amount > 0 AND order_status NOT IN ('cancelled', 'refunded') GROUP BY ALL
)
WHERE abs(amount_difference) > 0.01
