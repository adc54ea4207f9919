-- uses: catalogued, named_series
WITH RECURSIVE links AS (
    SELECT site_id, 'name' AS sort,
           nullif(trim(regexp_replace(lower(site_name), '[\t-\r\x1C-\x1F\x85\pZ]+', ' ', 'g')), '') AS link
    FROM sites
    UNION SELECT site_id, 'file', file_id FROM catalogued
    UNION SELECT site_id, 'installation', installation_id FROM named_series SEMI JOIN sites USING (site_id)
), reached AS (
    SELECT site_id, site_id AS other FROM sites
    UNION
    SELECT reached.site_id, b.site_id
    FROM reached JOIN links a ON a.site_id = other JOIN links b USING (sort, link)
)
SELECT site_id, min(other) AS group_id, count(*) AS n_sites FROM reached GROUP BY site_id
