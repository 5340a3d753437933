-- Values outside their ranges.
-- uses: staged_customers, staged_products
SELECT rule, row_id, value::DECIMAL(15, 2) AS value
FROM (
    SELECT 'age', customer_id, age, 0, 150 FROM staged_customers
    UNION ALL SELECT 'price_range', product_id, unit_price, 0, 1000000 FROM staged_products
    UNION ALL SELECT 'price_reasonable', product_id, unit_price, 1, 500000 FROM staged_products
    UNION ALL SELECT 'margin_range', product_id, profit_margin, -100, 100 FROM staged_products
    UNION ALL SELECT 'margin_percentage', product_id, profit_margin, 0, 100 FROM staged_products
    UNION ALL SELECT 'order_total', order_id, total_amount, 0, 1000000 FROM mall_orders
    UNION ALL SELECT 'quantity', order_item_id, quantity, 1, 100 FROM mall_order_items
) AS ranged(rule, row_id, value, low, high)
WHERE value NOT BETWEEN low AND high
