-- uses: irradiance_pairs
SELECT site_id, month_start, mwh FROM irradiance_pairs
