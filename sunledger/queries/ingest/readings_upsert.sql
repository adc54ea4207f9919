-- uses: valid_deliveries
SELECT site_id, kind, ts, kwh, reading_id, received_at
FROM valid_deliveries
QUALIFY row_number() OVER (PARTITION BY site_id, kind, ts ORDER BY received_at DESC, reading_id) = 1
