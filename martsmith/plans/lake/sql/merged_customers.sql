-- The last version of the summary.
-- uses: summary_versions
SELECT * EXCLUDE (version, batch_no) FROM summary_versions QUALIFY version = max(version) OVER ()
