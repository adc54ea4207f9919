-- uses: valid_deliveries, monthly_totals
WITH earlier AS (
    SELECT site_id, kind, date_trunc('month', ts)::DATE AS month_start, arg_min(kwh, reading_id) AS kwh
    FROM valid_deliveries WHERE received_at < TIMESTAMP '2023-12-15' GROUP BY site_id, kind, ts
), earlier_months AS (
    SELECT site_id, kind, month_start, count(*) AS n, sum(kwh) / 1000 AS total FROM earlier GROUP BY ALL
), earlier_spans AS (
    SELECT site_id, kind, min(month_start) AS lo, max(month_start) AS hi FROM earlier GROUP BY ALL
)
SELECT site_id, kind, month_start,
       CASE WHEN month_start BETWEEN lo AND hi THEN coalesce(total, 0) END AS mwh_before,
       mwh, n_readings - coalesce(n, 0) AS n_added
FROM monthly_totals
LEFT JOIN earlier_months USING (site_id, kind, month_start)
LEFT JOIN earlier_spans USING (site_id, kind)
