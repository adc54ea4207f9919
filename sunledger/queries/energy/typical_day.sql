-- uses: calendar_features
SELECT site_id, kind, slot,
       coalesce(4 * avg(kwh) FILTER (season = 'winter'), 0) AS winter,
       coalesce(4 * avg(kwh) FILTER (season = 'spring'), 0) AS spring,
       coalesce(4 * avg(kwh) FILTER (season = 'summer'), 0) AS summer,
       coalesce(4 * avg(kwh) FILTER (season = 'autumn'), 0) AS autumn
FROM (SELECT site_id, kind, unnest(range(96))::INT AS slot FROM calendar_features GROUP BY site_id, kind)
LEFT JOIN calendar_features USING (site_id, kind, slot)
GROUP BY site_id, kind, slot
