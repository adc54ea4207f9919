-- uses: readings
WITH levels AS (
    SELECT site_id, kind, list(kwh ORDER BY kwh)[ceil(98 * count(*) / 100)::BIGINT] AS high
    FROM readings WHERE kwh > 0 GROUP BY site_id, kind
)
SELECT site_id, kind, ts, kwh, kwh < 0 AS is_negative,
       kwh > 0 AND (hour(ts) = 23 OR hour(ts) <= 3) AS is_night,
       ts <> time_bucket(INTERVAL 15 MINUTE, ts) AS is_off_grid,
       coalesce(kwh > 4 * high, false) AS is_spike
FROM readings LEFT JOIN levels USING (site_id, kind)
WHERE is_negative OR is_night OR is_off_grid OR is_spike
