-- uses: catalogued, named_series, valid_deliveries
WITH measured AS (SELECT site_id, kind, min(ts) AS first_ts FROM valid_deliveries GROUP BY ALL)
SELECT site_id, kind, 'shared_file_id' AS finding
FROM catalogued QUALIFY count(*) OVER (PARTITION BY file_id) > 1
UNION SELECT site_id, kind, 'no_readings' FROM catalogued ANTI JOIN measured USING (site_id, kind)
UNION SELECT site_id, kind, 'uncatalogued' FROM measured ANTI JOIN catalogued USING (site_id, kind)
UNION SELECT site_id, kind, 'no_building' FROM catalogued ANTI JOIN named_series USING (site_id, kind)
UNION SELECT site_id, kind, 'dangling_reference' FROM named_series ANTI JOIN catalogued USING (site_id, kind)
UNION SELECT site_id, kind, 'several_buildings' FROM named_series GROUP BY site_id, kind HAVING count(*) > 1
UNION SELECT site_id, kind, 'wrong_start' FROM catalogued c SEMI JOIN measured USING (site_id, kind)
WHERE online_since IS DISTINCT FROM (
    SELECT strftime(min(first_ts), '%Y-%m') FROM measured m WHERE m.site_id = c.site_id
)
