-- Order lines with their flags.
SELECT * EXCLUDE (created_at, item_metadata), if(quantity > 1, 'multiple', 'single') AS quantity_type,
       least(quantity, unit_price) > 0 AS is_valid_record, line_total = quantity * unit_price AS has_exact_total
FROM mall_order_items
