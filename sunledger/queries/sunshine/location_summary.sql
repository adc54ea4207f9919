-- uses: irradiance_texts, irradiance_headers, irradiance_file_check, monthly_irradiance
WITH stated AS (
    SELECT location_id, regexp_extract(text, '^(Latitude|Longitude)') AS name,
           try_cast(regexp_extract(
               text,
               '^[^:]*:[\t-\r\x1C-\x1F\x85\pZ]*([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)[\t-\r\x1C-\x1F\x85\pZ]*$',
               1) AS DOUBLE) AS degrees
    FROM irradiance_texts LEFT JOIN irradiance_headers USING (location_id)
    WHERE name <> '' AND coalesce(line_no < header_line, true)
    QUALIFY row_number() OVER (PARTITION BY location_id, name ORDER BY line_no) = 1
), places AS (
    SELECT location_id, max(degrees) FILTER (name = 'Latitude' AND abs(degrees) <= 90) AS latitude,
           max(degrees) FILTER (name = 'Longitude' AND abs(degrees) <= 180) AS longitude
    FROM stated GROUP BY location_id
), records AS (
    SELECT location_id, count(*) AS n_months, min(month_start) AS first_month,
           max(month_start) AS last_month, sum(kwh_m2) AS total_kwh_m2
    FROM monthly_irradiance GROUP BY location_id
), located AS (
    SELECT location_id, count(*) AS n_sites FROM sites WHERE location_id IS NOT NULL GROUP BY 1
)
SELECT location_id, latitude, longitude, coalesce(n_sites, 0) AS n_sites,
       coalesce(status, 'no_file') AS status, coalesce(n_months, 0) AS n_months,
       first_month, last_month, total_kwh_m2
FROM irradiance_file_check
FULL JOIN located USING (location_id)
LEFT JOIN places USING (location_id)
LEFT JOIN records USING (location_id)
