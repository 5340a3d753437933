-- Each version's rows by erasure flag.
-- uses: summary_versions
SELECT version, batch_no, count(*) FILTER (gdpr_deleted) AS flagged, count(*) FILTER (NOT gdpr_deleted) AS unflagged,
       count(*) FILTER (gdpr_deleted IS NULL) AS never_asked
FROM summary_versions GROUP BY ALL
