-- Present products, staged.
-- uses: staged_product_extracts
SELECT * EXCLUDE (extracted_at) FROM staged_product_extracts QUALIFY extracted_at = max(extracted_at) OVER ()
