-- uses: readings, meter_ingest
SELECT site_id, kind, ts, kwh, 'export' AS origin FROM meter_ingest
UNION ALL
SELECT site_id, kind, ts, kwh, 'earlier' FROM readings ANTI JOIN meter_ingest USING (site_id, kind)
