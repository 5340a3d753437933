-- Every version of the customer summary if nobody is erased: each customer's row from their last delivery.
-- uses: appended_orders
WITH runs AS (
    SELECT batch_no, row_number() OVER (ORDER BY batch_no)::INT AS version FROM cafe_customers GROUP BY batch_no
),
sources AS (
    SELECT version AS written_in, id AS customer_id, nullif(name, '') AS customer_name,
           CASE WHEN version > 1 THEN coalesce(gdpr_deleted, false) END AS gdpr_deleted,
           count(order_id) AS order_count, coalesce(sum(order_total), 0)::BIGINT AS total_amount,
           min(ordered_at) AS first_order_at, max(ordered_at) AS last_order_at
    FROM (SELECT DISTINCT * FROM cafe_customers) c JOIN runs USING (batch_no)
    LEFT JOIN appended_orders o ON o.customer_id = c.id AND o.batch_no <= c.batch_no
    GROUP BY ALL
)
SELECT DISTINCT ON (version, customer_id) version, batch_no, sources.* EXCLUDE (written_in)
FROM runs JOIN sources ON written_in <= version
ORDER BY version, customer_id, written_in DESC
