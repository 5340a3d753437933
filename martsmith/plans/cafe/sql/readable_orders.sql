-- The order rows that have a time and all three amounts, copies included.
-- uses: typed_orders
SELECT * FROM typed_orders WHERE ordered_at IS NOT NULL AND subtotal + tax_paid + order_total IS NOT NULL
