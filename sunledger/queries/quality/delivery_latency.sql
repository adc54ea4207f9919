-- uses: valid_deliveries
WITH delays AS (
    SELECT *, date_diff('microsecond', ts, received_at) / 3.6e9 AS hours,
           EXISTS (
               FROM valid_deliveries later
               WHERE later.site_id = d.site_id AND later.kind = d.kind AND later.ts = d.ts
                 AND later.received_at > d.received_at AND later.kwh <> d.kwh
           ) AS is_revised
    FROM valid_deliveries d
    QUALIFY row_number() OVER (PARTITION BY site_id, kind, ts ORDER BY reading_id) = 1
)
SELECT coalesce(location_id, 'unknown') AS location_id, date_trunc('month', ts)::DATE AS month_start,
       count(*) AS n_readings, avg(hours) AS mean_hours, quantile_cont(hours, 0.5) AS p50_hours,
       quantile_cont(hours, 0.95) AS p95_hours, max(hours) AS max_hours,
       count(*) FILTER (hours > 336) AS n_late, count(*) FILTER (is_revised) AS n_revised
FROM delays LEFT JOIN sites USING (site_id)
GROUP BY 1, 2
