-- What each merge of the erasing summary did, found by comparing it with the version before.
-- uses: summary_versions
WITH states AS (
    SELECT version, customer_id,
           CASE WHEN gdpr_deleted IS NOT TRUE
                THEN (customer_name, order_count, total_amount, first_order_at, last_order_at) END AS is_now
    FROM summary_versions
)
SELECT version, TIMESTAMPTZ '2019-09-01 00:00:00+00' + to_hours(version) AS committed_at,
       count(is_now) AS record_count, count(is_now) FILTER (was IS NULL) AS inserted,
       count(is_now) FILTER (was IS NOT NULL AND was IS DISTINCT FROM is_now) AS changed,
       count(was) FILTER (is_now IS NULL) AS deleted
FROM (SELECT *, lag(is_now) OVER (PARTITION BY customer_id ORDER BY version) AS was FROM states)
GROUP BY version
