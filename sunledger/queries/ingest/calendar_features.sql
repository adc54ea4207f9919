-- uses: readings
SELECT site_id, kind, ts, kwh,
       year(ts)::INT AS year, month(ts)::INT AS month, dayofyear(ts)::INT AS day_of_year,
       hour(ts)::INT AS hour, (hour(ts) * 4 + minute(ts) // 15)::INT AS slot,
       CASE WHEN month(ts) IN (12, 1, 2) THEN 'winter'
            WHEN month(ts) <= 5 THEN 'spring'
            WHEN month(ts) <= 8 THEN 'summer'
            ELSE 'autumn' END AS season
FROM readings
