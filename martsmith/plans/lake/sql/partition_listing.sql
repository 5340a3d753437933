-- The order table's UTC days.
-- uses: appended_orders
SELECT timezone('UTC', ordered_at)::DATE AS order_day, count(*) AS record_count,
       min(ordered_at) AS first_ordered_at, max(ordered_at) AS last_ordered_at
FROM appended_orders GROUP BY ALL
