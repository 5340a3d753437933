-- What each hourly refresh publishes.
-- uses: orders_after_each_delivery
WITH runs AS (SELECT batch_no, row_number() OVER (ORDER BY batch_no) - 1 AS hours FROM cafe_orders GROUP BY batch_no),
per_customer AS (
    SELECT run, customer_id, count(*) AS orders, sum(lines) AS lines, sum(order_total) AS spent
    FROM orders_after_each_delivery GROUP BY ALL
),
first_listed AS (SELECT id AS customer_id, min(batch_no) AS since FROM cafe_customers GROUP BY ALL)
SELECT batch_no, TIMESTAMPTZ '2024-12-31 00:00:00+00' + to_hours(hours) AS run_at,
       coalesce(sum(orders), 0)::BIGINT AS order_count, coalesce(sum(lines), 0)::BIGINT AS item_count,
       coalesce(sum(spent), 0)::BIGINT AS revenue,
       (SELECT count(*) FROM first_listed WHERE since <= batch_no) AS customer_count,
       count(*) FILTER (orders > 1 AND since <= batch_no) AS returning_customers
FROM runs LEFT JOIN per_customer ON run = batch_no LEFT JOIN first_listed USING (customer_id)
GROUP BY batch_no, hours
