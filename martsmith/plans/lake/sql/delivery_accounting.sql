-- What became of each delivery's rows.
-- uses: readable_orders, appended_orders
WITH runs AS (
    SELECT batch_no, count(*) AS delivered,
           (SELECT max(ordered_at) FROM appended_orders a WHERE a.batch_no < o.batch_no) AS mark
    FROM cafe_orders o GROUP BY batch_no
),
lost AS (
    SELECT DISTINCT batch_no, order_id, order_total FROM readable_orders ANTI JOIN appended_orders USING (order_id)
)
SELECT batch_no, mark AS high_water_mark, delivered, delivered - count(order_id) AS unreadable,
       (SELECT count(*) FROM appended_orders a WHERE a.batch_no = runs.batch_no) AS appended,
       count(*) FILTER (ordered_at = mark) AS at_mark, count(*) FILTER (ordered_at < mark) AS late,
       (SELECT count(*) FROM lost WHERE lost.batch_no = runs.batch_no) AS lost_orders,
       (SELECT coalesce(sum(lost.order_total), 0)::BIGINT FROM lost WHERE lost.batch_no = runs.batch_no) AS lost_total
FROM runs LEFT JOIN readable_orders USING (batch_no)
GROUP BY runs.batch_no, mark, delivered
