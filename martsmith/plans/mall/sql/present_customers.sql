-- The latest customer extract.
SELECT * FROM mall_customers QUALIFY extracted_at = max(extracted_at) OVER ()
