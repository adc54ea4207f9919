-- uses: significant_gaps
SELECT DISTINCT site_id, kind, unnest(generate_series(year(start_date), year(end_date)))::INT AS year
FROM significant_gaps
