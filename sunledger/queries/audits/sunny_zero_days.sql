-- uses: site_days
SELECT site_id, reading_date, sun AS kwh_m2,
       sun * sum(kwh) FILTER (max_kwh > 0) OVER plant / sum(sun) FILTER (max_kwh > 0) OVER plant AS lost_kwh
FROM site_days WHERE sun >= 0.5
WINDOW plant AS (PARTITION BY site_id)
QUALIFY max_kwh <= 0
