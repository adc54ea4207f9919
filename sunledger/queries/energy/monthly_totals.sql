-- uses: readings
-- Readings and energy of every month of each series' life.
WITH observed AS (
    SELECT site_id, kind, date_trunc('month', ts)::DATE AS month_start, count(*) AS n, sum(kwh) AS kwh
    FROM readings GROUP BY ALL
), months AS (
    SELECT site_id, kind,
           unnest(generate_series(min(month_start), max(month_start), INTERVAL 1 MONTH))::DATE AS month_start
    FROM observed GROUP BY site_id, kind
)
SELECT site_id, kind, month_start, coalesce(n, 0) AS n_readings, coalesce(kwh, 0) / 1000 AS mwh
FROM months LEFT JOIN observed USING (site_id, kind, month_start)
