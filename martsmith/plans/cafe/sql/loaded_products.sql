-- The menu without copies.
SELECT DISTINCT nullif(sku, '') AS sku, nullif(type, '') AS product_type,
       try_cast(regexp_extract(price, '^-?\d{1,9}$') AS BIGINT) AS price
FROM cafe_products
