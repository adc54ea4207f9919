-- uses: annual_site_grid, gap_years
SELECT site_id, kind, year, mwh, mwh > 0 AND gap_years.year IS NOT NULL AS has_gap,
       mwh > 0 AND year = 2024 AS is_partial
FROM annual_site_grid LEFT JOIN gap_years USING (site_id, kind, year)
