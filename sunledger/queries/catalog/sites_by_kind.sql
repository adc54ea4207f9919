-- uses: catalogued
SELECT site_id, kind, site_name, online_since, site_order FROM catalogued WHERE kind = 'production'
