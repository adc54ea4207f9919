-- uses: readings
SELECT site_id, kind, ts, kwh FROM readings
