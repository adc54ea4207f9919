-- uses: irradiance_ingest
WITH observed AS (
    SELECT location_id, date_trunc('month', ts)::DATE AS month_start, round(sum(kwh_m2), 9) AS total
    FROM irradiance_ingest GROUP BY ALL
), months AS (
    SELECT location_id,
           unnest(generate_series(min(month_start), max(month_start), INTERVAL 1 MONTH))::DATE AS month_start
    FROM observed GROUP BY location_id
)
SELECT location_id, month_start, coalesce(total, 0) AS kwh_m2
FROM months LEFT JOIN observed USING (location_id, month_start)
