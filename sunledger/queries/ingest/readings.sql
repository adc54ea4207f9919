-- uses: valid_deliveries
-- The first valid delivery of each series and stamp.
SELECT site_id, kind, ts, kwh, reading_id
FROM valid_deliveries
QUALIFY row_number() OVER (PARTITION BY site_id, kind, ts ORDER BY reading_id) = 1
