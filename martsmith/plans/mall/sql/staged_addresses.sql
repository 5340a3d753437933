-- Present addresses, staged.
-- uses: staged_address_extracts
SELECT * EXCLUDE (extracted_at) FROM staged_address_extracts QUALIFY extracted_at = max(extracted_at) OVER ()
