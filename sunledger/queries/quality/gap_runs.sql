-- uses: missing_slots
SELECT site_id, kind, min(ts) AS gap_start, max(ts) AS gap_end, count(*) AS n_slots
FROM (
    SELECT *, ts - to_minutes(15 * row_number() OVER (PARTITION BY site_id, kind ORDER BY ts)) AS run
    FROM missing_slots
) GROUP BY site_id, kind, run
