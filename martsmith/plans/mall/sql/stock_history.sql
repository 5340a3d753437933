-- Each run of consecutive extracts in which a product is present with the same stock figures.
WITH runs AS (
    SELECT extracted_at, row_number() OVER in_turn AS run, lead(extracted_at) OVER in_turn AS next_run_at
    FROM (SELECT DISTINCT extracted_at FROM mall_products)
    WINDOW in_turn AS (ORDER BY extracted_at)
), sightings AS (
    SELECT *, run - row_number() OVER (PARTITION BY product_id, stock_quantity, quantity_reserved ORDER BY run) AS spell
    FROM mall_products JOIN runs USING (extracted_at)
), spells AS (
    SELECT product_id, stock_quantity, quantity_reserved, min(extracted_at) AS valid_from,
           max(ifnull(next_run_at, TIMESTAMPTZ '9999-12-31 00:00:00+00')) AS valid_to
    FROM sightings GROUP BY product_id, stock_quantity, quantity_reserved, spell
)
SELECT product_id, row_number() OVER (PARTITION BY product_id ORDER BY valid_from)::INT AS version_no,
       stock_quantity, quantity_reserved, valid_from, valid_to,
       CASE WHEN lead(valid_from) OVER (PARTITION BY product_id ORDER BY valid_from) = valid_to THEN 'change'
            WHEN valid_to < TIMESTAMPTZ '9999-12-31 00:00:00+00' THEN 'delete' END AS closed_by
FROM spells
