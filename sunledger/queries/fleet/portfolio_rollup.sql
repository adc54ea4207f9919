-- uses: named_series, readings
WITH members AS (
    SELECT 'site' AS level, site_id AS entity_id, site_id, kind FROM named_series
    UNION SELECT 'installation', installation_id, site_id, kind FROM named_series
    UNION SELECT 'portfolio', 'all', site_id, kind FROM named_series
)
SELECT level, entity_id, kind, period, count(DISTINCT site_id) AS n_series, sum(kwh) / 1000 AS mwh
FROM members
JOIN (SELECT *, unnest([strftime(ts, '%Y'), 'all']) AS period FROM readings) USING (site_id, kind)
GROUP BY ALL
