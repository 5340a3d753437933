-- Totals of the erasing summary for each way of naming each version.
-- uses: summary_versions
SELECT unnest(if(version = max(version) OVER (), ['current'], []) || ['version', 'at_commit', 'after_commit'])
           AS read_by, *
FROM (
    SELECT version, count(*) FILTER (stays) AS customer_count,
           coalesce(sum(order_count) FILTER (stays), 0)::BIGINT AS order_count,
           coalesce(sum(total_amount) FILTER (stays), 0)::BIGINT AS total_amount,
           max(last_order_at) FILTER (stays) AS last_order_at
    FROM (SELECT *, gdpr_deleted IS NOT TRUE AS stays FROM summary_versions) GROUP BY ALL
)
