-- Present products with their lines on standing orders.
-- uses: present_products, staged_products
SELECT product_id, p.product_name, category_name, p.unit_price, p.cost, profit_margin, stock_quantity,
       status = 'active' AS is_active, ifnull(sum(quantity), 0)::BIGINT AS total_sold_quantity,
       ifnull(sum(line_total), 0)::DECIMAL(15, 2) AS total_revenue, count(DISTINCT order_id) AS total_orders,
       ifnull(sum((i.unit_price - p.cost) * quantity), 0)::DECIMAL(15, 2) AS total_profit
FROM present_products p JOIN staged_products USING (product_id)
LEFT JOIN (
    SELECT * FROM mall_order_items
    WHERE order_id IN (SELECT order_id FROM mall_orders WHERE order_status NOT IN ('cancelled', 'refunded'))
) i USING (product_id)
GROUP BY ALL
