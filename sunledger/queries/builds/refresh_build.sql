-- uses: monthly_energy, annual_energy, typical_day, heatmap, heatmap_year, completeness_json
-- uses: annual_irradiance, site_timeline, annual_overview, annual_totals, annual_with_irradiance
-- uses: monthly_by_year, heatmap_scale
SELECT 'annual_irradiance' AS table_name, 'aggregates' AS stage, count(*) AS n_rows FROM annual_irradiance
UNION ALL SELECT 'monthly_energy', 'aggregates', count(*) FROM monthly_energy JOIN sites USING (site_id)
UNION ALL SELECT 'annual_energy', 'aggregates', count(*) FROM annual_energy JOIN sites USING (site_id)
UNION ALL SELECT 'typical_day', 'aggregates', count(*) FROM typical_day JOIN sites USING (site_id)
UNION ALL SELECT 'heatmap', 'aggregates', count(*) FROM heatmap JOIN sites USING (site_id)
UNION ALL SELECT 'heatmap_year', 'aggregates', count(*) FROM heatmap_year JOIN sites USING (site_id)
UNION ALL SELECT 'completeness_json', 'aggregates', count(*) FROM completeness_json JOIN sites USING (site_id)
UNION ALL SELECT 'site_timeline', 'charts', count(*) FROM site_timeline
UNION ALL SELECT 'annual_overview', 'charts', count(*) FROM annual_overview
UNION ALL SELECT 'annual_totals', 'charts', count(*) FROM annual_totals
UNION ALL SELECT 'annual_with_irradiance', 'charts', count(*) FROM annual_with_irradiance
UNION ALL SELECT 'monthly_by_year', 'charts', count(*) FROM monthly_by_year JOIN sites USING (site_id)
UNION ALL SELECT 'heatmap_scale', 'charts', count(*) FROM heatmap_scale JOIN sites USING (site_id)
