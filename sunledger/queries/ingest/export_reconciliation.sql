-- uses: readings, meter_ingest
SELECT site_id, kind, date_trunc('month', ts)::DATE AS month_start,
       count(*) FILTER (s.kwh IS NULL) AS n_added, count(*) FILTER (e.kwh IS NULL) AS n_lost,
       count(*) FILTER (abs(s.kwh - e.kwh) > 1e-6) AS n_changed,
       count(*) FILTER (abs(s.kwh - e.kwh) <= 1e-6) AS n_same,
       coalesce(sum(s.kwh), 0) / 1000 AS stored_mwh, coalesce(sum(e.kwh), 0) / 1000 AS export_mwh
FROM (FROM readings SEMI JOIN meter_ingest USING (site_id, kind)) s
FULL JOIN meter_ingest e USING (site_id, kind, ts)
GROUP BY 1, 2, 3
