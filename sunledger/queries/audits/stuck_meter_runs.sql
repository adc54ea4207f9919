-- uses: readings
WITH marked AS (
    SELECT *, (lag(kwh) OVER w = kwh AND lag(ts) OVER w + INTERVAL 15 MINUTE = ts) IS NOT TRUE AS opens
    FROM readings WINDOW w AS (PARTITION BY site_id, kind ORDER BY ts)
)
SELECT site_id, kind, min(ts) AS run_start, max(ts) AS run_end, count(*) AS n_readings, kwh
FROM (SELECT *, sum(opens::INT) OVER (PARTITION BY site_id, kind ORDER BY ts) AS run FROM marked)
WHERE kwh > 0 GROUP BY site_id, kind, run, kwh HAVING count(*) >= 8
