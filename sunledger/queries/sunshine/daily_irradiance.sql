-- uses: irradiance_ingest
-- The sunshine of each location's well-measured days.
SELECT location_id, ts::DATE AS reading_date, round(sum(kwh_m2), 9) AS sun
FROM irradiance_ingest GROUP BY ALL HAVING count(kwh_m2) >= 22
