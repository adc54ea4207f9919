-- uses: catalogued, valid_deliveries
SELECT site_id, kind,
       EXISTS (FROM catalogued c WHERE c.site_id = s.site_id AND c.kind = s.kind) AS configured,
       EXISTS (FROM valid_deliveries v WHERE v.site_id = s.site_id AND v.kind = s.kind) AS available
FROM (SELECT site_id, unnest(['injection', 'production']) AS kind FROM sites) s
