-- uses: installation_plants, calendar_features
SELECT installation_id, year, n_sites, sum(kwh) AS kwh, sum(kwh) / kwp AS kwh_per_kwp,
       100 * sum(kwh) / kwh_per_year AS pct_of_stated,
       100 * count(*) / (n_sites * 96 * dayofyear(make_date(year, 12, 31))) AS coverage_pct
FROM installation_plants JOIN calendar_features USING (site_id)
WHERE kind = 'production' GROUP BY installation_id, year, n_sites, kwp, kwh_per_year
