-- Customers cut into fifths by recency, frequency and spend.
-- uses: appended_orders
SELECT *, ntile(5) OVER (ORDER BY -recency, customer_id)::INT AS r_score,
       ntile(5) OVER (ORDER BY frequency, customer_id)::INT AS f_score,
       ntile(5) OVER (ORDER BY monetary, customer_id)::INT AS m_score
FROM (
    SELECT customer_id, min(last_day - day)::INT AS recency, count(*) AS frequency, sum(order_total)::BIGINT AS monetary
    FROM (SELECT *, timezone('UTC', ordered_at)::DATE AS day, max(day) OVER () AS last_day FROM appended_orders)
    WHERE customer_id IS NOT NULL GROUP BY ALL
)
