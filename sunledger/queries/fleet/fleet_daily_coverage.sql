-- uses: daily_totals
WITH active AS (
    SELECT site_id, kind,
           unnest(generate_series(min(reading_date), max(reading_date), INTERVAL 1 DAY))::DATE AS reading_date
    FROM daily_totals GROUP BY site_id, kind
)
SELECT kind, reading_date, count(*) AS n_active, count(n_readings) AS n_reporting,
       count(*) FILTER (n_readings >= 92) AS n_full, coalesce(sum(n_readings), 0)::BIGINT AS n_readings
FROM active LEFT JOIN daily_totals USING (site_id, kind, reading_date) GROUP BY kind, reading_date
