-- Categories with their validity and their number of present products.
-- uses: present_products
SELECT *, '' NOT IN (trim(category_name), trim(category_code)) AS is_valid_record,
       (SELECT count(*) FROM present_products p WHERE p.category_id = c.category_id) AS product_count
FROM mall_categories c
