-- The last edited present product per name and category.
-- uses: present_products
SELECT DISTINCT ON (product_name, category_id) product_id, product_name, category_id, unit_price, cost,
       stock_quantity, updated_at, count(*) OVER (PARTITION BY product_name, category_id) - 1 AS removed_count
FROM present_products ORDER BY product_name, category_id, updated_at DESC, product_id
