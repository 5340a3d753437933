-- Totals of all time, of January 2019 and of its 15th.
-- uses: appended_orders
SELECT range_name, count(order_id) AS order_count, sum(order_total)::BIGINT AS order_total
FROM (VALUES ('all', ''), ('month', '2019-01'), ('day', '2019-01-15')) AS ranges(range_name, written_as)
LEFT JOIN appended_orders ON starts_with(timezone('UTC', ordered_at)::VARCHAR, written_as)
GROUP BY ALL
