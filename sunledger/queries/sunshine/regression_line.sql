-- uses: irradiance_regression, irradiance_pairs
SELECT site_id, point_no, lo + point_no * (hi - lo) / 99 AS kwh_m2, intercept + slope * kwh_m2 AS mwh_fit
FROM irradiance_regression JOIN (
    SELECT site_id, min(kwh_m2) AS lo, max(kwh_m2) AS hi, unnest(range(100))::INT AS point_no
    FROM irradiance_pairs GROUP BY site_id
) USING (site_id)
WHERE slope IS NOT NULL
