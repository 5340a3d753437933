-- Each customer version with the attributes of the extract that opened it.
-- uses: version_periods, staged_customer_extracts, staged_address_extracts
SELECT DISTINCT ON (id, version_no) id AS customer_id, version_no, md5(id || '#' || version_no) AS customer_key,
       customer_name, email, phone, registration_date, customer_status, customer_tenure_segment,
       prefecture, city, region, full_address, address_id IS NOT NULL AS has_default_address, valid_from, valid_to
FROM version_periods
JOIN staged_customer_extracts c ON kind = 'customer' AND c.customer_id = id AND c.extracted_at = opened_by
LEFT JOIN staged_address_extracts a
    ON a.customer_id = id AND a.extracted_at = opened_by AND is_default AND a.is_valid_record
ORDER BY id, version_no, address_id DESC
