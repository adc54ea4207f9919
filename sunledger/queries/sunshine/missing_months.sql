-- uses: monthly_energy_nullable, monthly_irradiance
SELECT site_id, count(month_start) AS n_irradiance_months, count(month_start) - count(mwh) AS n_missing
FROM (SELECT * FROM sites SEMI JOIN monthly_energy_nullable USING (site_id))
LEFT JOIN monthly_irradiance USING (location_id)
LEFT JOIN monthly_energy_nullable USING (site_id, month_start)
GROUP BY site_id
