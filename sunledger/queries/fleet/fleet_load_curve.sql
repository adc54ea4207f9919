-- uses: readings
SELECT kind, time_bucket(INTERVAL 15 MINUTE, ts) AS slot_start, count(DISTINCT site_id) AS n_series,
       4 * sum(kwh) AS kw
FROM readings GROUP BY ALL
