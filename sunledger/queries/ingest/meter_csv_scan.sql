-- uses: export_fields, source_discovery
SELECT site_id, kind, file_name, line_no, date_text, time_text, value_text
FROM source_discovery JOIN export_fields USING (file_name)
