-- uses: named_series
-- Each installation's distinct production sites, with its stated figures.
SELECT installation_id, site_id, count(*) OVER (PARTITION BY installation_id) AS n_sites,
       if(isfinite(brief.kwp) AND brief.kwp > 0, brief.kwp, NULL) AS kwp,
       if(brief.kwh_per_year > 0, brief.kwh_per_year, NULL) AS kwh_per_year
FROM (SELECT DISTINCT installation_id, site_id FROM named_series WHERE kind = 'production')
JOIN installations USING (installation_id)
