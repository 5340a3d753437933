-- The 500 paying customer names with the most orders.
-- uses: customer_lifetime_value
SELECT row_number() OVER (ORDER BY total_orders DESC, customer_name)::INT AS position, *
FROM (
    SELECT customer_name, count(*) AS distinct_customers, max(status) AS customer_status,
           sum(total_orders)::BIGINT AS total_orders, sum(total_amount)::DECIMAL(20, 2) AS total_amount,
           sum(c.customer_lifetime_value)::DECIMAL(20, 2) AS customer_lifetime_value
    FROM customer_lifetime_value c GROUP BY ALL
)
WHERE customer_lifetime_value > 0 QUALIFY position <= 500
