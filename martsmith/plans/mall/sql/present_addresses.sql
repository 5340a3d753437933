-- The latest address extract.
SELECT * FROM mall_addresses QUALIFY extracted_at = max(extracted_at) OVER ()
