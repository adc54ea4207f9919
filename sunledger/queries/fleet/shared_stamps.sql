-- uses: numbered_buildings, readings
-- The stamps that both meters of a building report.
SELECT installation_id, building_no, i.ts, p.kwh AS production, i.kwh AS injection
FROM numbered_buildings
JOIN readings i ON i.kind = 'injection' AND i.site_id = injection_site
JOIN readings p ON p.kind = 'production' AND p.site_id = production_site AND p.ts = i.ts
