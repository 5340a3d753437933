-- Every delivered order row, typed, with null where a field cannot be read.
SELECT nullif(id, '') AS order_id, nullif(customer, '') AS customer_id,
       CASE WHEN regexp_full_match(
                ordered_at,
                '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?(Z|[+-]((0\d|1[0-7]):[0-5]\d|18:00))?')
             AND NOT starts_with(ordered_at, '0000')
            THEN try_cast(ordered_at || if(regexp_matches(ordered_at, 'T.*[Z+-]'), '', 'Z') AS TIMESTAMPTZ)
       END AS ordered_at,
       nullif(store_id, '') AS store_id,
       try_cast(regexp_extract(subtotal, '^-?\d{1,9}$') AS BIGINT) AS subtotal,
       try_cast(regexp_extract(tax_paid, '^-?\d{1,9}$') AS BIGINT) AS tax_paid,
       try_cast(regexp_extract(order_total, '^-?\d{1,9}$') AS BIGINT) AS order_total,
       try_cast(regexp_extract(coupon_discount, '^-?\d{1,9}$') AS BIGINT) AS coupon_discount,
       batch_no
FROM cafe_orders
