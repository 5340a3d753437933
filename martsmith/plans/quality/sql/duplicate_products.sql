-- Names that occur more than once in a category.
-- uses: present_products
SELECT product_name, category_id, count(*) AS product_count, list_sort(list(product_id)) AS product_ids
FROM present_products GROUP BY ALL HAVING product_count > 1
