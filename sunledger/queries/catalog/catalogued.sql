-- One row per site and kind that has a file id.
SELECT *, 'injection' AS kind, files.injection AS file_id FROM sites WHERE file_id IS NOT NULL
UNION ALL
SELECT *, 'production' AS kind, files.production AS file_id FROM sites WHERE file_id IS NOT NULL
