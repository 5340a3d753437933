-- Valid orders whose subtotal is not the sum of their valid lines.
-- uses: staged_orders
SELECT order_id, items_total AS calculated_subtotal, subtotal AS recorded_subtotal,
       abs(items_total - subtotal)::DECIMAL(20, 2) AS difference
FROM staged_orders WHERE is_valid_record AND item_count > 0 AND difference > 0.01
