-- Stored rows with and without a coupon, per delivery.
-- uses: appended_orders_with_coupon
SELECT batch_no, coupon_discount IS NOT NULL AS has_coupon, count(*) AS row_count
FROM appended_orders_with_coupon GROUP BY ALL
