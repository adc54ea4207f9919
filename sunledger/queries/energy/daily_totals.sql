-- uses: readings
-- Readings and energy of every observed day.
SELECT site_id, kind, ts::DATE AS reading_date, count(*) AS n_readings, round(sum(kwh), 9) AS kwh,
       max(kwh) AS max_kwh
FROM readings GROUP BY site_id, kind, reading_date
