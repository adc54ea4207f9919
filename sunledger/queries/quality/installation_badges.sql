-- uses: installation_series, completeness_badge
SELECT installation_id, building_no, building_label, kind, site_id, pct_present, grade, n_gaps,
       start_date, end_date, gaps
FROM installation_series
JOIN completeness_badge USING (site_id, kind)
LEFT JOIN completeness_json USING (site_id, kind)
