-- uses: calendar_features, missing_slots, monthly_totals
WITH usual AS (
    SELECT site_id, kind, month % 12 // 3 AS season_no, slot, avg(kwh) AS kwh
    FROM calendar_features GROUP BY ALL
), holes AS (
    SELECT site_id, kind, date_trunc('month', ts)::DATE AS month_start,
           month(ts) % 12 // 3 AS season_no, hour(ts) * 4 + minute(ts) // 15 AS slot
    FROM missing_slots
)
SELECT site_id, kind, month_start, mwh AS measured_mwh, count(slot) AS n_missing,
       count(slot) - count(kwh) AS n_unfilled, coalesce(sum(kwh), 0) / 1000 AS estimated_mwh
FROM monthly_totals
LEFT JOIN holes USING (site_id, kind, month_start)
LEFT JOIN usual USING (site_id, kind, season_no, slot)
GROUP BY site_id, kind, month_start, mwh
