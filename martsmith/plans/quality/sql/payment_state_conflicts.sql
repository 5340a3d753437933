-- Orders whose payments contradict their status.
SELECT *, CASE WHEN order_status IN ('shipped', 'delivered') THEN
                   CASE WHEN payment_total NOT BETWEEN order_total - 1 AND order_total + 1
                            THEN 'payment_amount_mismatch'
                        WHEN payment_count = 0 THEN 'missing_payment' END
               WHEN order_status IN ('pending', 'processing') THEN if(payment_total > order_total, 'overpayment', NULL)
               WHEN order_status = 'cancelled' THEN if(payment_total > 0, 'payment_for_cancelled_order', NULL)
          END AS inconsistency_type
FROM (
    SELECT order_id, order_status, total_amount AS order_total,
           ifnull(sum(payment_amount), 0)::DECIMAL(20, 2) AS payment_total, count(payment_id) AS payment_count
    FROM mall_orders LEFT JOIN mall_payments USING (order_id) GROUP BY ALL
)
WHERE inconsistency_type IS NOT NULL
