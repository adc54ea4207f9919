-- uses: catalogued, readings
SELECT site_id, kind, max(ts) AS last_ts, arg_max(kwh, ts) AS last_kwh,
       max(ts) FILTER (kwh > 0) AS last_positive_ts,
       CASE WHEN last_ts IS NULL THEN 'never'
            WHEN last_ts < TIMESTAMP '2024-04-13' THEN 'silent'
            WHEN last_positive_ts >= TIMESTAMP '2024-04-13' THEN 'live'
            ELSE 'idle' END AS status
FROM catalogued LEFT JOIN readings USING (site_id, kind) GROUP BY site_id, kind
