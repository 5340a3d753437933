-- Each order by its last readable row.
-- uses: readable_orders
SELECT DISTINCT ON (order_id) * FROM readable_orders ORDER BY order_id, batch_no DESC
