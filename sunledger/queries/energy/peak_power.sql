-- uses: readings
WITH peaks AS (
    SELECT * FROM readings
    QUALIFY row_number() OVER (PARTITION BY site_id, kind, ts::DATE ORDER BY kwh DESC, ts) = 1
)
SELECT site_id, kind, year(ts)::INT AS year,
       row_number() OVER (PARTITION BY site_id, kind, year(ts) ORDER BY kwh DESC, ts)::INT AS peak_rank,
       ts, 4 * kwh AS kw
FROM peaks QUALIFY peak_rank <= 3
