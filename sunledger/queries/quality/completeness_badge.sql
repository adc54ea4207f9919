-- uses: catalogued, series_spans, completeness_json
SELECT site_id, kind, round(100 - s.pct_missing::DECIMAL(18, 2), 1)::DOUBLE AS pct_present, grade,
       len(gaps) AS n_gaps
FROM catalogued
LEFT JOIN series_spans s USING (site_id, kind)
LEFT JOIN completeness_json USING (site_id, kind)
