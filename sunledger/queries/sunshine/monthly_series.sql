-- uses: monthly_energy_nullable, monthly_irradiance
-- The months of plants and locations in one table.
SELECT 'production' AS source, site_id AS source_id, month_start, mwh AS amount
FROM monthly_energy_nullable
UNION ALL
SELECT 'irradiance', location_id, month_start, kwh_m2 FROM monthly_irradiance
