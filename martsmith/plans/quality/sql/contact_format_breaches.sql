-- Phone numbers and mail addresses that break a rule.
-- uses: present_customers
SELECT customer_id, 'phone_format' AS rule, phone AS value FROM present_customers
WHERE NOT regexp_full_match(phone, '0\d{1,3}-\d{4}-\d{4}')
UNION ALL SELECT customer_id, 'email_domain', email FROM present_customers
WHERE lower(regexp_extract(email, '@([^@]*)', 1)) IN ('spam.example', 'fake.example', 'test.test', 'tempmail.example')
UNION ALL SELECT customer_id, 'email_length', email FROM present_customers
WHERE length(trim(email)) NOT BETWEEN 5 AND 100
