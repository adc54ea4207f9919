-- uses: readings
-- The days with a noon plateau at the plant's limit, without the estimate of what they lost.
WITH plants AS (
    SELECT 'meter' AS source, site_id, ts, kwh FROM readings WHERE kind = 'production'
    UNION ALL
    SELECT 'inverter', site_id, ts, arg_min(kwh, reading_id)
    FROM inverter_readings WHERE ts IS NOT NULL AND isfinite(kwh) GROUP BY site_id, ts
), flat AS (
    SELECT *, ts::DATE AS reading_date, max(kwh) OVER (PARTITION BY source, site_id, ts::DATE) AS peak
    FROM plants QUALIFY peak > 0 AND kwh >= 0.99::DOUBLE * peak
), days AS (
    SELECT source, site_id, reading_date, peak, count(*) AS n_flat, min(ts) AS first_ts,
           max(ts) AS last_ts, list(ts) FILTER (hour(ts) BETWEEN 10 AND 15) AS noon
    FROM flat GROUP BY 1, 2, 3, 4
)
SELECT source, site_id, reading_date, 4 * peak AS limit_kw, n_flat, first_ts, last_ts
FROM (
    FROM days
    WHERE list_bool_or([
        list_has_all(noon, [t + INTERVAL 15 MINUTE, t + INTERVAL 30 MINUTE, t + INTERVAL 45 MINUTE])
        FOR t IN noon
    ])
) JOIN plants USING (source, site_id)
WHERE kwh > 0
GROUP BY source, site_id, reading_date, peak, n_flat, first_ts, last_ts
HAVING 50 * count(*) FILTER (kwh > 1.1::DOUBLE * peak) <= count(*)
