-- uses: daily_totals, daily_irradiance
-- The days on which a plant and its sunshine are both well measured.
SELECT site_id, reading_date, kwh, max_kwh, sun
FROM daily_totals JOIN sites USING (site_id) JOIN daily_irradiance USING (location_id, reading_date)
WHERE kind = 'production' AND n_readings >= 92
