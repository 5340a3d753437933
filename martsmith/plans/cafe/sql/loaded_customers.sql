-- Each customer by their last row.
SELECT DISTINCT ON (id) nullif(id, '') AS customer_id, nullif(name, '') AS customer_name
FROM cafe_customers ORDER BY id, batch_no DESC
