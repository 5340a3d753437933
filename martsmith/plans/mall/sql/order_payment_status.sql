-- Every order with its leading payment status, latest payment and line counts.
-- uses: present_customers
SELECT order_id, customer_id, customer_name, order_date, order_status, total_amount, shipping_fee, tax_amount,
       payment_status, payment_method, payment_date, ifnull(lines, 0) AS item_count,
       ifnull(units, 0)::BIGINT AS total_quantity
FROM mall_orders LEFT JOIN present_customers USING (customer_id)
LEFT JOIN (
    SELECT order_id,
           ifnull(['completed', 'failed', 'refunded'][
               min(list_position(['completed', 'failed', 'refunded'], payment_status))], 'pending') AS payment_status,
           last(payment_method ORDER BY payment_date NULLS FIRST, payment_id) AS payment_method,
           max(payment_date) AS payment_date
    FROM mall_payments GROUP BY order_id
) USING (order_id)
LEFT JOIN (SELECT order_id, count(*) AS lines, sum(quantity) AS units FROM mall_order_items GROUP BY ALL)
    USING (order_id)
