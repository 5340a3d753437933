-- Valid present customers with their newest default address, valid or not.
-- uses: staged_customers, staged_addresses
SELECT DISTINCT ON (c.customer_id) c.customer_id, customer_status, tenure_by_years AS customer_tenure_segment,
       prefecture, region
FROM staged_customers c LEFT JOIN staged_addresses a ON a.customer_id = c.customer_id AND is_default
WHERE c.is_valid_record ORDER BY c.customer_id, address_id DESC
