-- Orders whose billing address is not known to be their customer's.
-- uses: present_addresses
SELECT order_id, customer_id, billing_address_id,
       billing_address_id IS NOT NULL OR customer_id NOT IN (SELECT customer_id FROM present_addresses) AS is_certain
FROM mall_orders o ANTI JOIN present_addresses a ON a.customer_id = o.customer_id AND address_id = billing_address_id
