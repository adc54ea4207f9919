-- uses: file_readings
-- The dates of each export file's gaps of two days or more.
WITH holes AS (
    SELECT *, ts - to_minutes(15 * row_number() OVER (PARTITION BY file_name ORDER BY ts)) AS run
    FROM (
        SELECT file_name, unnest(generate_series(min(ts), max(ts), INTERVAL 15 MINUTE)) AS ts
        FROM file_readings GROUP BY file_name
    ) ANTI JOIN file_readings USING (file_name, ts)
)
SELECT file_name, min(ts)::DATE AS start_date, max(ts)::DATE AS end_date,
       count(*) OVER (PARTITION BY file_name) AS n_gaps
FROM holes GROUP BY file_name, run HAVING count(*) >= 192
