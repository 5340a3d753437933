-- Each order line by its last row.
SELECT DISTINCT ON (id) id, nullif(order_id, '') AS order_id, nullif(sku, '') AS sku
FROM cafe_order_items ORDER BY id, batch_no DESC
