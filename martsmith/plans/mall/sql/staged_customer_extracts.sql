-- The customers of every extract, cleaned, as of 2024-12-31.
SELECT customer_id, trim(customer_name) AS customer_name, lower(trim(email)) AS email, phone, registration_date,
       status AS customer_status,
       CASE WHEN registration_date >= '2024-12-01' THEN 'new' WHEN registration_date >= '2024-01-01' THEN 'existing'
            ELSE 'long_term' END AS customer_tenure_segment,
       CASE WHEN registration_date >= '2023-12-31' THEN 'new' WHEN registration_date >= '2022-12-31' THEN 'existing'
            ELSE 'long_term' END AS tenure_by_years,
       year(age(TIMESTAMP '2024-12-31', birth_date::TIMESTAMP)) AS age, updated_at,
       trim(customer_name) <> '' AND contains(email, '@') AS is_valid_record, extracted_at
FROM mall_customers
