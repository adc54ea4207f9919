-- uses: installation_plants, site_days
WITH counting AS (
    SELECT installation_id, kwp, reading_date, sum(kwh) AS day_kwh, avg(sun) AS day_sun
    FROM installation_plants JOIN site_days USING (site_id)
    GROUP BY ALL HAVING count(*) = max(n_sites)
)
SELECT installation_id, date_trunc('month', reading_date)::DATE AS month_start, count(*) AS n_days,
       sum(day_kwh) AS kwh, sum(day_sun) AS kwh_m2,
       if(kwh_m2 > 0, kwh / (kwp * kwh_m2), NULL) AS performance_ratio
FROM counting GROUP BY installation_id, month_start, kwp
