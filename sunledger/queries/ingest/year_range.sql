-- uses: readings
SELECT site_id, kind, ts, kwh FROM readings WHERE year(ts) BETWEEN 2018 AND 2023
