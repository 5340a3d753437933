-- Valid present customers with their newest valid default address.
-- uses: staged_customers, staged_addresses
SELECT DISTINCT ON (c.customer_id) c.customer_id, customer_name, email, phone, registration_date, customer_status,
       customer_tenure_segment, address_id AS default_address_id, prefecture, city, region, full_address,
       address_id IS NOT NULL AS has_default_address, updated_at
FROM staged_customers c
LEFT JOIN staged_addresses a ON a.customer_id = c.customer_id AND is_default AND a.is_valid_record
WHERE c.is_valid_record ORDER BY c.customer_id, address_id DESC
