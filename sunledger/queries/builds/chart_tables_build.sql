-- uses: site_timeline, annual_overview, monthly_by_year, typical_day, heatmap
WITH points AS (
    SELECT site_id, kind, 'monthly' AS chart, count(*) AS n FROM monthly_by_year GROUP BY ALL
    UNION ALL SELECT site_id, kind, 'typical_day', 4 * count(*) FROM typical_day GROUP BY ALL
    UNION ALL SELECT site_id, kind, 'heatmap', count(*) FROM heatmap GROUP BY ALL
), kinds AS (SELECT unnest(['injection', 'production']) AS kind)
SELECT concat_ws('_', site_id, chart, kind) AS chart_name, site_id, kind, n IS NULL AS placeholder,
       coalesce(n, 0) AS n_points
FROM (SELECT site_id, kind, unnest(['monthly', 'typical_day', 'heatmap']) AS chart FROM sites, kinds)
LEFT JOIN points USING (site_id, kind, chart)
UNION ALL
SELECT 'annual_overview_' || kind, NULL, kind, count(year) = 0, count(year)
FROM kinds LEFT JOIN annual_overview USING (kind) GROUP BY kind
UNION ALL
SELECT 'timeline', NULL, NULL, false, count(*) FROM site_timeline
