-- Each present product's available stock against its reorder level.
-- uses: present_products
SELECT *,
       CASE stock_status WHEN 'reorder' THEN reorder_level - available_quantity
                         WHEN 'sufficient' THEN 0 END AS shortfall,
       CASE stock_status WHEN 'reorder' THEN reorder_quantity WHEN 'sufficient' THEN 0 END AS quantity_to_order
FROM (
    SELECT product_id, product_name, sku, supplier_id, status AS product_status, stock_quantity, quantity_reserved,
           stock_quantity::BIGINT - quantity_reserved AS available_quantity, reorder_level, reorder_quantity,
           CASE WHEN stock_quantity < 0 OR quantity_reserved < 0 OR reorder_level < 0 OR reorder_quantity < 0
                  OR quantity_reserved > stock_quantity THEN 'invalid'
                WHEN reorder_level IS NULL THEN 'no_level'
                WHEN available_quantity <= reorder_level THEN 'reorder'
                ELSE 'sufficient' END AS stock_status
    FROM present_products LEFT JOIN mall_reorder_levels USING (product_id)
)
