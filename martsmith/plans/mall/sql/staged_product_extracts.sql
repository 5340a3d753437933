-- The products of every extract, cleaned and enriched. The margin is rounded in whole numbers, to be exact.
-- uses: category_paths
SELECT product_id, trim(product_name) AS product_name, product_code, sku, unit_price, cost,
       CASE WHEN unit_price > 0 AND cost > 0 THEN sign(gain) * ((20000 * abs(gain) + base) // (2 * base)) * 0.01
            WHEN unit_price > 0 AND coalesce(cost, 0) = 0 THEN 100
            WHEN unit_price = 0 AND cost > 0 THEN -100 END::DECIMAL(15, 2) AS profit_margin,
       CASE WHEN unit_price < 1000 THEN 'low' WHEN unit_price < 5000 THEN 'medium' WHEN unit_price < 20000 THEN 'high'
            ELSE 'premium' END AS price_tier,
       status AS product_status, category_id, category_name, category_path, supplier_id, supplier_name,
       supplier_status, p.updated_at,
       category_name IS NOT NULL AND supplier_name IS NOT NULL AS has_valid_references,
       trim(product_name) <> '' AND unit_price > 0 AS is_valid_record, extracted_at
FROM (SELECT *, ((unit_price - cost) * 100)::BIGINT AS gain, (unit_price * 100)::BIGINT AS base FROM mall_products) p
LEFT JOIN mall_categories USING (category_id) LEFT JOIN category_paths USING (category_id)
