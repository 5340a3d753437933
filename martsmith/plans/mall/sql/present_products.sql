-- The latest product extract.
SELECT * FROM mall_products QUALIFY extracted_at = max(extracted_at) OVER ()
