-- Products whose sku prefix is not allowed for their type.
-- uses: loaded_order_items, loaded_products
SELECT sku, product_type, split_part(sku, '-', 1) AS prefix,
       CASE product_type WHEN 'food' THEN 'FOD, SET' WHEN 'beverage' THEN 'BEV' END AS allowed_prefixes,
       (SELECT count(*) FROM loaded_order_items i WHERE i.sku = p.sku) AS line_count
FROM loaded_products p
WHERE (product_type = 'food' AND prefix IN ('FOD', 'SET') OR product_type = 'beverage' AND prefix = 'BEV') IS NOT TRUE
