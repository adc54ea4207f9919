-- uses: named_series, catalogued
SELECT installation_id, building_no, building_label, kind, site_id, file_id
FROM named_series JOIN catalogued USING (site_id, kind)
