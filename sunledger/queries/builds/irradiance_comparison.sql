-- uses: exported_months, monthly_irradiance
WITH fits AS (
    SELECT site_id, date_diff('month', min(month_start), max(month_start)) + 1 AS n_months,
           n_months - count(*) AS n_excluded, sum(mwh) AS total_mwh,
           coalesce(n_sunny, 0) - count(kwh_m2) AS n_missing, count(kwh_m2) AS n_pairs,
           n_pairs >= 3 AND count(DISTINCT kwh_m2) > 1 AS can_fit,
           count(DISTINCT mwh) FILTER (kwh_m2 IS NOT NULL) > 1 AS varies,
           if(can_fit, regr_slope(mwh, kwh_m2), NULL) AS slope,
           if(can_fit, regr_intercept(mwh, kwh_m2), NULL) AS intercept,
           if(can_fit AND varies, corr(mwh, kwh_m2) ** 2, NULL) AS r2
    FROM exported_months
    JOIN sites USING (site_id)
    LEFT JOIN monthly_irradiance USING (location_id, month_start)
    LEFT JOIN (SELECT location_id, count(*) AS n_sunny FROM monthly_irradiance GROUP BY ALL) USING (location_id)
    WHERE kind = 'production' AND n_readings > 0 AND year BETWEEN 2018 AND 2023
    GROUP BY site_id, n_sunny
)
SELECT * EXCLUDE (can_fit, varies) FROM fits
