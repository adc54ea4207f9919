-- uses: annual_energy, year_axis
SELECT site_id, kind, year, coalesce(mwh, 0) AS mwh
FROM (SELECT DISTINCT site_id, kind FROM annual_energy SEMI JOIN sites USING (site_id))
JOIN year_axis USING (kind)
LEFT JOIN annual_energy USING (site_id, kind, year)
