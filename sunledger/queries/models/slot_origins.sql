-- uses: readings, implausible_readings, stuck_meter_runs
-- Every slot of the repaired curves, with its reading if that stands.
SELECT site_id, kind, ts,
       CASE WHEN r.kwh IS NULL THEN 'missing' WHEN is_spike THEN 'spike' WHEN is_stuck THEN 'stuck'
            ELSE 'measured' END AS origin,
       if(origin = 'measured', r.kwh, NULL) AS measured_kwh
FROM (
    SELECT site_id, kind, unnest(generate_series(min(ts), max(ts), INTERVAL 15 MINUTE)) AS ts
    FROM readings GROUP BY site_id, kind
)
LEFT JOIN readings r USING (site_id, kind, ts)
LEFT JOIN implausible_readings USING (site_id, kind, ts)
LEFT JOIN (
    SELECT site_id, kind, unnest(generate_series(run_start, run_end, INTERVAL 15 MINUTE)) AS ts,
           true AS is_stuck
    FROM stuck_meter_runs
) USING (site_id, kind, ts)
