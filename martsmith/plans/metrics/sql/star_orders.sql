-- The star's orders with their customer's dimensions.
-- uses: staged_orders, star_customers
SELECT *, customer_status IS NOT NULL AS has_customer FROM staged_orders LEFT JOIN star_customers USING (customer_id)
WHERE is_valid_record AND order_date BETWEEN '2020-01-01' AND '2030-12-30'
