-- The assessment per table. Means are rounded in whole numbers, to be exact.
-- uses: quality_assessment
SELECT table_name,
       (((sum(s) * 200)::BIGINT + count(s)) // nullif(2 * count(s), 0) * 0.01)::DECIMAL(5, 2) AS overall_quality_score,
       min(s) AS min_quality_score, max(s) AS max_quality_score,
       ifnull(['POOR', 'FAIR', 'GOOD', 'EXCELLENT'][
           1 + (sum(s - 60) >= 0)::INT + (sum(s - 80) >= 0)::INT + (sum(s - 95) >= 0)::INT], 'POOR') AS quality_grade,
       count(*) FILTER (s >= 95) AS excellent_dimensions, count(*) FILTER (s >= 80 AND s < 95) AS good_dimensions,
       count(*) FILTER (s < 80) AS poor_dimensions, count(*) AS total_assessments,
       count(*) FILTER (passed) AS passed_assessments, count(*) FILTER (NOT passed) AS failed_assessments,
       ((20000 * passed_assessments + count(*)) // (2 * count(*)) * 0.01)::DECIMAL(5, 2) AS pass_rate
FROM (SELECT table_name, quality_score AS s, quality_status = 'PASS' AS passed FROM quality_assessment)
GROUP BY table_name
