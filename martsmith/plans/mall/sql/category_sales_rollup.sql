-- Each line counted for its category and for all of that category's ancestors.
-- uses: category_paths, category_lineages, order_item_fact, product_history
WITH credited AS (
    SELECT unnest(ids) AS category_id, p.category_id AS sold_in, order_id, quantity, line_total
    FROM order_item_fact i JOIN product_history p ON p.product_id = i.product_id AND version_no = product_version
    JOIN category_lineages USING (category_id)
)
SELECT category_id, category_path, depth, ifnull(own, 0)::DECIMAL(20, 2) AS own_sales,
       ifnull(total, 0)::DECIMAL(20, 2) AS total_sales, ifnull(units, 0)::BIGINT AS total_quantity,
       ifnull(orders, 0) AS order_count
FROM category_paths LEFT JOIN (
    SELECT category_id, sum(line_total) FILTER (sold_in = category_id) AS own, sum(line_total) AS total,
           sum(quantity) AS units, count(DISTINCT order_id) AS orders
    FROM credited GROUP BY category_id
) USING (category_id)
WHERE depth IS NOT NULL
