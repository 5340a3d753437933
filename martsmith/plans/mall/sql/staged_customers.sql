-- Present customers, cleaned.
-- uses: staged_customer_extracts
SELECT * EXCLUDE (extracted_at) FROM staged_customer_extracts QUALIFY extracted_at = max(extracted_at) OVER ()
