-- One row per building, numbered within its installation.
SELECT installation_id, building_no::INT AS building_no, building.label AS building_label,
       building.site_ids.injection AS injection_site, building.site_ids.production AS production_site
FROM (
    SELECT installation_id, generate_subscripts(buildings, 1) AS building_no, unnest(buildings) AS building
    FROM installations
)
