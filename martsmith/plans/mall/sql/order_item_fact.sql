-- Valid lines of those orders, with the product version of their date.
-- uses: staged_order_items, order_fact, product_history
SELECT order_item_id, order_id, i.product_id, customer_id, order_date, customer_version,
       version_no AS product_version, quantity, i.unit_price, line_total, quantity_type
FROM staged_order_items i JOIN order_fact USING (order_id)
LEFT JOIN product_history p ON p.product_id = i.product_id
    AND order_date BETWEEN timezone('UTC', valid_from)::DATE AND timezone('UTC', valid_to)::DATE - 1
WHERE is_valid_record
