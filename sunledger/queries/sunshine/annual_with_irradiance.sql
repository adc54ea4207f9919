-- uses: annual_energy, annual_irradiance
SELECT *, count(kwh_m2) OVER (PARTITION BY location_id) > 0 AS has_irradiance
FROM (
    SELECT location_id, year, sum(mwh) AS total_mwh FROM annual_energy JOIN sites USING (site_id)
    WHERE kind = 'production' AND location_id IS NOT NULL GROUP BY ALL
) LEFT JOIN annual_irradiance USING (location_id, year)
