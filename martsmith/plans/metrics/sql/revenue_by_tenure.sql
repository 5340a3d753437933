-- Revenue per tenure segment, largest first.
-- uses: star_orders
SELECT customer_tenure_segment, sum(total_amount)::DECIMAL(20, 2) AS revenue, count(*) AS order_count,
       row_number() OVER (ORDER BY revenue DESC, customer_tenure_segment NULLS LAST)::INT AS position
FROM star_orders GROUP BY customer_tenure_segment
