-- uses: monthly_totals, heatmap_year, completeness_json, monthly_irradiance
SELECT site_id, kind, min(month_start) AS first_month, max(month_start) AS last_month,
       count(*) AS n_months, sum(mwh) AS total_mwh, year AS heatmap_year,
       100 - pct_missing AS pct_complete, len(gaps) AS n_gaps
FROM monthly_totals
JOIN heatmap_year USING (site_id, kind)
JOIN completeness_json USING (site_id, kind)
GROUP BY ALL
UNION ALL BY NAME
SELECT location_id, 'irradiance' AS kind, min(month_start) AS first_month,
       max(month_start) AS last_month, count(*) AS n_months
FROM monthly_irradiance GROUP BY location_id
