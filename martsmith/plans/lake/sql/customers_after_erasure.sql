-- The summary without the customers whose last word was to be erased.
-- uses: merged_customers
SELECT * FROM merged_customers WHERE gdpr_deleted IS NOT TRUE
