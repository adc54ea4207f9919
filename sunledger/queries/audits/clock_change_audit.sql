-- uses: valid_deliveries
WITH stamps AS (
    SELECT site_id, kind, ts, hour(ts) = 2 AS in_hour, list(kwh ORDER BY reading_id) AS amounts,
           list(received_at ORDER BY reading_id) AS receipts
    FROM valid_deliveries
    WHERE month(ts) IN (3, 10) AND dayname(ts) = 'Sunday' AND month(ts + INTERVAL 7 DAY) <> month(ts)
    GROUP BY site_id, kind, ts
)
SELECT site_id, kind, ts::DATE AS change_date, if(month(ts) = 3, 'spring', 'autumn') AS clock_change,
       count(*) FILTER (in_hour) AS n_kept,
       coalesce(sum(amounts[1]) FILTER (in_hour), 0) AS kept_kwh,
       count(*) FILTER (in_hour AND receipts[1] = receipts[2]) AS n_second_pass,
       coalesce(sum(amounts[2]) FILTER (in_hour AND receipts[1] = receipts[2]), 0) AS dropped_kwh
FROM stamps GROUP BY ALL
