-- The order table without the coupon column.
-- uses: appended_orders_with_coupon
SELECT * EXCLUDE (coupon_discount) FROM appended_orders_with_coupon
