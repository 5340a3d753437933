-- The star's lines with their order's and product's dimensions.
-- uses: staged_order_items, star_orders, staged_products
SELECT order_item_id, order_id, has_customer, quantity, line_total, category_name,
       p.product_id IS NOT NULL AS has_product
FROM staged_order_items i JOIN star_orders USING (order_id)
LEFT JOIN staged_products p ON p.product_id = i.product_id AND p.is_valid_record
WHERE i.is_valid_record AND has_exact_total
