-- uses: source_discovery, file_readings
SELECT site_id, kind, ts, kwh, file_name FROM source_discovery JOIN file_readings USING (file_name)
