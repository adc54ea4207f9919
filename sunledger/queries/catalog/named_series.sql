-- uses: numbered_buildings
-- One row per building and series that it names.
SELECT *, 'injection' AS kind, injection_site AS site_id FROM numbered_buildings WHERE site_id IS NOT NULL
UNION ALL
SELECT *, 'production' AS kind, production_site AS site_id FROM numbered_buildings WHERE site_id IS NOT NULL
