-- Present customers with their standing orders. The mean is rounded in whole numbers, to be exact.
-- uses: present_customers, staged_customers
WITH standing AS (
    SELECT *, (total_amount * 100)::BIGINT AS hundredths,
           (SELECT sum(payment_amount) FROM mall_payments p
            WHERE p.order_id = o.order_id AND payment_status = 'completed') AS paid
    FROM mall_orders o WHERE order_status NOT IN ('cancelled', 'refunded')
)
SELECT customer_id, c.customer_name, c.email, c.registration_date, status, age,
       min(order_date) AS first_order_date, max(order_date) AS last_order_date, count(order_id) AS total_orders,
       ifnull(sum(total_amount), 0)::DECIMAL(15, 2) AS total_amount,
       ifnull((sign(sum(hundredths)) * ((2 * abs(sum(hundredths)) + count(*)) // (2 * count(*))))::BIGINT * 0.01, 0)
           ::DECIMAL(15, 2) AS avg_order_amount,
       ifnull(sum(paid), 0)::DECIMAL(15, 2) AS customer_lifetime_value
FROM present_customers c JOIN staged_customers USING (customer_id) LEFT JOIN standing USING (customer_id)
GROUP BY ALL
