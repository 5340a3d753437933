-- Orders with date parts, size segment and the totals of their valid lines.
-- uses: staged_order_items
SELECT o.order_id, customer_id, order_number, order_date, order_status, subtotal, tax_amount, shipping_fee,
       total_amount, year(order_date)::INT AS order_year, month(order_date)::INT AS order_month,
       day(order_date)::INT AS order_day, quarter(order_date)::INT AS order_quarter,
       dayofweek(order_date)::INT AS order_day_of_week,
       CASE WHEN total_amount < 3000 THEN 'small' WHEN total_amount < 10000 THEN 'medium'
            WHEN total_amount < 30000 THEN 'large' ELSE 'extra_large' END AS order_size_segment,
       total_amount > 0 AS is_valid_record,
       count(order_item_id) AS item_count, coalesce(sum(quantity), 0)::BIGINT AS total_quantity,
       coalesce(sum(line_total), 0)::DECIMAL(20, 2) AS items_total,
       min(unit_price) AS min_item_price, max(unit_price) AS max_item_price, avg(unit_price) AS avg_item_price,
       any_value(subtotal) = sum(line_total) AS is_total_consistent
FROM mall_orders o LEFT JOIN staged_order_items i ON i.order_id = o.order_id AND i.is_valid_record
GROUP BY ALL
