-- Derived values that disagree with a recalculation. The margin's allowance covers its rounding.
-- uses: present_customers, staged_customers, staged_products
SELECT rule, row_id, recorded::DECIMAL(20, 2) AS recorded, calculated::DECIMAL(20, 2) AS calculated,
       (recorded - calculated)::DECIMAL(20, 2) AS difference
FROM (
    SELECT 'line_total', order_item_id, line_total, quantity * unit_price, 0.01 FROM mall_order_items
    UNION ALL SELECT 'profit_margin', product_id, profit_margin,
        if(unit_price = 0, -100, 100 - 100 * cost / nullif(unit_price, 0))::DECIMAL(20, 2), 0.01 FROM staged_products
    UNION ALL SELECT 'age', customer_id, age, 2024 - year(birth_date), 1
    FROM staged_customers JOIN present_customers USING (customer_id)
) AS compared(rule, row_id, recorded, calculated, allowed)
WHERE abs(recorded - calculated) > allowed
