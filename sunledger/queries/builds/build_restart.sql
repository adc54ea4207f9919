-- uses: exported_months
SELECT * EXCLUDE (year), sum(mwh) OVER (PARTITION BY site_id, kind, year) AS year_mwh FROM exported_months
