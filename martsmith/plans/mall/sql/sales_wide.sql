-- Each line with everything known about it at the time. The percentage is rounded in whole numbers.
-- uses: order_item_fact, order_fact, customer_history, product_history, calendar
SELECT order_item_id, order_id, i.order_date, order_status, order_size_segment, subtotal, tax_amount, shipping_fee,
       total_amount, i.customer_id, customer_name, email, customer_status, customer_tenure_segment, prefecture, city,
       region, registration_date, i.product_id, product_name, product_code, sku, price_tier, category_name,
       supplier_name, product_status, p.unit_price AS product_unit_price, i.unit_price AS order_unit_price,
       quantity, line_total, quantity_type, year, month, quarter, day_name, weekday_flag, fiscal_year,
       fiscal_quarter, (i.unit_price - p.unit_price)::DECIMAL(12, 2) AS price_difference,
       (sign(price_difference) * 0.01 * (
           (20000 * (abs(price_difference) * 100)::BIGINT + (p.unit_price * 100)::BIGINT)
           // (p.unit_price * 200)::BIGINT))::DECIMAL(15, 2) AS price_change_percent,
       CASE WHEN total_amount >= 30000 THEN 'High' WHEN total_amount >= 10000 THEN 'Medium' ELSE 'Low' END
           AS order_value_segment,
       CASE WHEN quantity > 3 THEN 'Bulk' WHEN quantity > 1 THEN 'Multiple' ELSE 'Single' END AS purchase_pattern
FROM order_item_fact i JOIN order_fact USING (order_id)
JOIN customer_history c ON c.customer_id = i.customer_id AND c.version_no = i.customer_version
JOIN product_history p ON p.product_id = i.product_id AND p.version_no = i.product_version
JOIN calendar ON date_key = i.order_date
