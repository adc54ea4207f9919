-- uses: monthly_energy_nullable, irradiance_pairs
WITH fits AS (
    SELECT site_id, count(p.mwh) AS n_pairs, count(*) - count(m.mwh) AS n_excluded,
           n_pairs >= 3 AND count(DISTINCT kwh_m2) > 1 AS can_fit,
           if(can_fit, regr_slope(p.mwh, kwh_m2), NULL) AS slope,
           if(can_fit, regr_intercept(p.mwh, kwh_m2), NULL) AS intercept,
           if(can_fit AND count(DISTINCT round(p.mwh, 12)) > 1, corr(p.mwh, kwh_m2) ** 2, NULL) AS r2
    FROM monthly_energy_nullable m
    SEMI JOIN sites USING (site_id)
    LEFT JOIN irradiance_pairs p USING (site_id, month_start)
    GROUP BY site_id
)
SELECT * EXCLUDE (can_fit) FROM fits
