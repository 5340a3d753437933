-- The readable rows later than everything delivered before them. Coupons are stored from delivery 3 on.
-- uses: readable_orders
SELECT order_id, customer_id, ordered_at, store_id, subtotal, tax_paid, order_total, batch_no,
       CASE WHEN batch_no > 2 THEN coupon_discount END AS coupon_discount
FROM readable_orders o
WHERE (ordered_at <= (SELECT max(ordered_at) FROM readable_orders e WHERE e.batch_no < o.batch_no)) IS NOT TRUE
