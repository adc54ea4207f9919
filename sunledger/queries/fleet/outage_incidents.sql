-- uses: gap_runs
WITH located AS (
    SELECT location_id, gap_runs.* FROM gap_runs JOIN sites USING (site_id) WHERE n_slots >= 192
), openings AS (
    SELECT DISTINCT location_id, gap_start AS incident_start FROM located a
    WHERE NOT EXISTS (
        FROM located b
        WHERE b.location_id = a.location_id AND b.gap_start < a.gap_start AND b.gap_end >= a.gap_start
    )
)
SELECT l.location_id, incident_start, max(gap_end) AS incident_end, count(*) AS n_gaps,
       count(DISTINCT (site_id, kind)) AS n_series, sum(n_slots)::BIGINT AS n_slots
FROM located l ASOF JOIN openings o ON l.location_id = o.location_id AND gap_start >= incident_start
GROUP BY ALL
