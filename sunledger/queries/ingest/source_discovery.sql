-- uses: catalogued
SELECT site_id, kind, file_id, min(file_name) AS file_name, count(file_name) > 0 AS found,
       count(file_name) AS n_candidates
FROM catalogued
LEFT JOIN export_files ON contains(file_name, file_id) AND regexp_matches(file_name, '\.[cC][sS][vV]$')
GROUP BY site_id, kind, file_id
