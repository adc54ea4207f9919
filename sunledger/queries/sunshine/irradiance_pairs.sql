-- uses: monthly_energy_nullable, monthly_irradiance
SELECT site_id, month_start, location_id, kwh_m2, mwh
FROM monthly_energy_nullable
JOIN sites USING (site_id)
JOIN monthly_irradiance USING (location_id, month_start)
WHERE mwh IS NOT NULL
