-- Each product version with the attributes of the extract that opened it.
-- uses: version_periods, staged_product_extracts
SELECT product_id, version_no, md5(id || '#' || version_no) AS product_key, product_name, product_code, sku,
       unit_price, cost, profit_margin, price_tier, product_status, category_id, category_name, category_path,
       supplier_id, supplier_name, valid_from, valid_to
FROM version_periods
JOIN staged_product_extracts ON kind = 'product' AND product_id = id AND extracted_at = opened_by
