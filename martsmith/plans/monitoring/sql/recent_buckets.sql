-- The last 16 UTC days of 2024, and their hours, each counted back from the end of the year.
SELECT unit, back, TIMESTAMPTZ '2025-01-01 00:00:00+00' - to_hours(back * hours) AS bucket_start,
       bucket_start + to_hours(hours) AS bucket_end
FROM (
    SELECT *, unnest(generate_series(1, 384 // hours)) AS back
    FROM (VALUES ('day', 24), ('hour', 1)) AS units(unit, hours)
)
