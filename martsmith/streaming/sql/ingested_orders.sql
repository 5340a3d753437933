-- Each distinct readable order row with its UTC day.
-- uses: readable_orders
SELECT DISTINCT order_id, batch_no, customer_id, ordered_at, timezone('UTC', ordered_at)::DATE AS order_day,
       store_id, subtotal, tax_paid, order_total, coupon_discount
FROM readable_orders
