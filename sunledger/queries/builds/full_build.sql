-- uses: exported_months, source_discovery, file_outages, annual_irradiance
WITH grid AS (
    SELECT site_id, kind, year, coalesce(round(sum(mwh), 12), 0) AS mwh
    FROM (SELECT DISTINCT site_id, kind FROM exported_months)
    JOIN (SELECT DISTINCT kind, year FROM exported_months) USING (kind)
    LEFT JOIN exported_months USING (site_id, kind, year)
    GROUP BY ALL
)
SELECT site_id, kind, year, mwh, sum(mwh) OVER (PARTITION BY kind, year) AS kind_total_mwh,
       mwh > 0 AND EXISTS (
           FROM file_outages o
           WHERE o.file_name = s.file_name AND grid.year BETWEEN year(start_date) AND year(end_date)
       ) AS has_gap,
       mwh > 0 AND year = 2024 AS is_partial,
       if(kind = 'production', kwh_m2, NULL) AS kwh_m2
FROM grid
JOIN source_discovery s USING (site_id, kind)
JOIN sites USING (site_id)
LEFT JOIN annual_irradiance USING (location_id, year)
