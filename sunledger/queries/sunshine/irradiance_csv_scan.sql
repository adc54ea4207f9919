-- uses: sample_lines
SELECT * FROM sample_lines QUALIFY bool_and(ts IS NOT NULL) OVER (PARTITION BY location_id)
