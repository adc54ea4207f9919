-- uses: meter_ingest
-- Readings and energy of every month in the life of each series that is loaded from an export.
WITH observed AS (
    SELECT site_id, kind, date_trunc('month', ts)::DATE AS month_start, count(*) AS n,
           round(sum(kwh), 9) AS kwh
    FROM meter_ingest GROUP BY ALL
), months AS (
    SELECT site_id, kind,
           unnest(generate_series(min(month_start), max(month_start), INTERVAL 1 MONTH))::DATE AS month_start
    FROM observed GROUP BY site_id, kind
)
SELECT site_id, kind, year(month_start)::INT AS year, month_start, coalesce(n, 0) AS n_readings,
       coalesce(kwh, 0) / 1000 AS mwh
FROM months LEFT JOIN observed USING (site_id, kind, month_start)
