-- The delivered rows with a stamp and a finite value, once per reading_id.
SELECT DISTINCT * FROM meter_readings WHERE ts IS NOT NULL AND isfinite(kwh)
