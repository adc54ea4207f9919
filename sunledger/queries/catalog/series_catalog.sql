-- uses: catalogued
SELECT site_id, kind, file_id, site_name, online_since,
       row_number() OVER (PARTITION BY kind ORDER BY site_order, site_id) AS kind_position
FROM catalogued
