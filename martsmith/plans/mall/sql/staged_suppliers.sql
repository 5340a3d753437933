-- Each supplier as its last edited product describes it.
-- uses: present_products
SELECT DISTINCT ON (supplier_id) supplier_id, supplier_name, supplier_status,
       count(*) OVER (PARTITION BY supplier_id) AS product_count,
       coalesce(trim(supplier_name), '') <> '' AS is_valid_record
FROM present_products ORDER BY supplier_id, updated_at DESC, product_id DESC
