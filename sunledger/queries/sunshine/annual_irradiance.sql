-- uses: monthly_irradiance
SELECT location_id, year(month_start)::INT AS year, sum(kwh_m2) AS kwh_m2
FROM monthly_irradiance GROUP BY ALL
