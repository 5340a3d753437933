-- Every customer and product version, compared with the one before it, and the orders tied to it.
-- uses: customer_history, product_history, order_fact, order_item_fact
WITH versions AS (
    SELECT 'customer' AS entity, v.customer_id AS entity_id, v.version_no, v.customer_name AS name,
           v.customer_status AS status, v.email, NULL::DECIMAL(10, 2) AS unit_price, v.valid_from, v.valid_to,
           list_sort(list_filter([
               if(v.customer_name IS DISTINCT FROM p.customer_name, 'customer_name', NULL),
               if(v.email IS DISTINCT FROM p.email, 'email', NULL),
               if(v.phone IS DISTINCT FROM p.phone, 'phone', NULL),
               if(v.registration_date IS DISTINCT FROM p.registration_date, 'registration_date', NULL),
               if(v.customer_status IS DISTINCT FROM p.customer_status, 'customer_status', NULL),
               if(v.customer_tenure_segment IS DISTINCT FROM p.customer_tenure_segment,
                  'customer_tenure_segment', NULL),
               if(v.prefecture IS DISTINCT FROM p.prefecture, 'prefecture', NULL),
               if(v.city IS DISTINCT FROM p.city, 'city', NULL),
               if(v.region IS DISTINCT FROM p.region, 'region', NULL),
               if(v.full_address IS DISTINCT FROM p.full_address, 'full_address', NULL),
               if(v.has_default_address IS DISTINCT FROM p.has_default_address, 'has_default_address', NULL)
           ], lambda changed: changed IS NOT NULL)) AS changed_columns
    FROM customer_history v
    JOIN customer_history p ON p.customer_id = v.customer_id AND p.version_no = greatest(v.version_no - 1, 1)
    UNION ALL
    SELECT 'product', v.product_id, v.version_no, v.product_name, v.product_status, NULL, v.unit_price,
           v.valid_from, v.valid_to,
           list_sort(list_filter([
               if(v.product_name IS DISTINCT FROM p.product_name, 'product_name', NULL),
               if(v.product_code IS DISTINCT FROM p.product_code, 'product_code', NULL),
               if(v.sku IS DISTINCT FROM p.sku, 'sku', NULL),
               if(v.unit_price IS DISTINCT FROM p.unit_price, 'unit_price', NULL),
               if(v.cost IS DISTINCT FROM p.cost, 'cost', NULL),
               if(v.profit_margin IS DISTINCT FROM p.profit_margin, 'profit_margin', NULL),
               if(v.price_tier IS DISTINCT FROM p.price_tier, 'price_tier', NULL),
               if(v.product_status IS DISTINCT FROM p.product_status, 'product_status', NULL),
               if(v.category_id IS DISTINCT FROM p.category_id, 'category_id', NULL),
               if(v.category_name IS DISTINCT FROM p.category_name, 'category_name', NULL),
               if(v.category_path IS DISTINCT FROM p.category_path, 'category_path', NULL),
               if(v.supplier_id IS DISTINCT FROM p.supplier_id, 'supplier_id', NULL),
               if(v.supplier_name IS DISTINCT FROM p.supplier_name, 'supplier_name', NULL)
           ], lambda changed: changed IS NOT NULL))
    FROM product_history v
    JOIN product_history p ON p.product_id = v.product_id AND p.version_no = greatest(v.version_no - 1, 1)
), tied(entity, entity_id, version_no, order_id, order_date) AS (
    SELECT 'customer', customer_id, customer_version, order_id, order_date FROM order_fact
    UNION SELECT 'product', product_id, product_version, order_id, order_date FROM order_item_fact
)
SELECT entity, entity_id, version_no, name, status, email, unit_price, valid_from, valid_to,
       valid_to = TIMESTAMPTZ '9999-12-31 00:00:00+00' AS is_current, changed_columns,
       count(order_id) AS order_count, min(order_date) AS first_order_date, max(order_date) AS last_order_date
FROM versions LEFT JOIN tied USING (entity, entity_id, version_no)
GROUP BY ALL
