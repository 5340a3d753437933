-- The versions of every customer and product, found by playing the extracts through one at a time.
-- uses: staged_customer_extracts, staged_product_extracts
WITH RECURSIVE seen AS (
    SELECT *, dense_rank() OVER (PARTITION BY kind ORDER BY extracted_at) AS run
    FROM (
        SELECT 'customer' AS kind, customer_id AS id, extracted_at, updated_at, is_valid_record
        FROM staged_customer_extracts
        UNION ALL
        SELECT 'product', product_id, extracted_at, updated_at, is_valid_record FROM staged_product_extracts
    )
),
state(kind, id, run, version_no, opened_by, valid_from, closed_at, is_open) AS (
    SELECT DISTINCT kind, id, 0::BIGINT, 0, NULL::TIMESTAMPTZ, NULL::TIMESTAMPTZ, NULL::TIMESTAMPTZ, false FROM seen
    UNION ALL
    SELECT kind, id, run, version_no + opens::INT, if(opens, extracted_at, opened_by),
           if(opens, greatest(updated_at, closed_at), valid_from),
           CASE WHEN present THEN NULL WHEN is_open THEN greatest(extracted_at, valid_from) ELSE closed_at END,
           present
    FROM (
        SELECT state.* REPLACE (runs.run AS run), runs.extracted_at, seen.updated_at, seen.id IS NOT NULL AS present,
               present AND (NOT is_open OR seen.updated_at > valid_from) AS opens
        FROM state
        JOIN (SELECT DISTINCT kind, run, extracted_at FROM seen) runs
            ON runs.kind = state.kind AND runs.run = state.run + 1
        LEFT JOIN seen ON seen.kind = state.kind AND seen.id = state.id AND seen.run = runs.run AND is_valid_record
    )
)
SELECT kind, id, version_no, opened_by, valid_from,
       coalesce(max(closed_at), lead(valid_from) OVER (PARTITION BY kind, id ORDER BY version_no),
                TIMESTAMPTZ '9999-12-31 00:00:00+00') AS valid_to
FROM state WHERE version_no > 0 GROUP BY kind, id, version_no, opened_by, valid_from
