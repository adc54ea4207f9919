-- uses: source_discovery
SELECT file_name,
       CASE WHEN NOT regexp_matches(file_name, '\.[cC][sS][vV]$') THEN 'not_csv'
            WHEN EXISTS (FROM source_discovery s WHERE contains(f.file_name, s.file_id)) THEN 'shadowed'
            ELSE 'unknown_id' END AS reason,
       (SELECT count(*) FROM export_lines l WHERE l.file_name = f.file_name) AS n_lines
FROM export_files f ANTI JOIN source_discovery USING (file_name)
