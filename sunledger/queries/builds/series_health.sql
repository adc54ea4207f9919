-- uses: ingest_report, completeness_badge, monthly_energy, gap_filled_energy, peak_power
-- uses: implausible_readings, stuck_meter_runs
-- Each catalogued series' load status with the analyses of whatever meter_readings holds.
SELECT site_id, kind, status, pct_present, grade, start_date, end_date, gaps, total_mwh,
       estimated_mwh, peak_kw,
       if(status = 'loaded', coalesce(n_odd, 0), NULL) AS n_implausible,
       if(status = 'loaded', coalesce(n_stuck, 0), NULL) AS n_stuck_runs
FROM ingest_report
JOIN completeness_badge USING (site_id, kind)
LEFT JOIN completeness_json USING (site_id, kind)
LEFT JOIN (SELECT site_id, kind, sum(mwh) AS total_mwh FROM monthly_energy GROUP BY ALL)
    USING (site_id, kind)
LEFT JOIN (SELECT site_id, kind, sum(estimated_mwh) AS estimated_mwh FROM gap_filled_energy GROUP BY ALL)
    USING (site_id, kind)
LEFT JOIN (SELECT site_id, kind, max(kw) AS peak_kw FROM peak_power GROUP BY ALL)
    USING (site_id, kind)
LEFT JOIN (SELECT site_id, kind, count(*) AS n_odd FROM implausible_readings GROUP BY ALL)
    USING (site_id, kind)
LEFT JOIN (SELECT site_id, kind, count(*) AS n_stuck FROM stuck_meter_runs GROUP BY ALL)
    USING (site_id, kind)
