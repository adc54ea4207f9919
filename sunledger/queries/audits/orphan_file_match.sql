-- uses: file_outages, unused_files, source_discovery
WITH scored AS (
    SELECT o.file_name, site_id, kind, count(*) AS n_shared,
           count(*) / (o.n_gaps + c.n_gaps - count(*)) AS similarity
    FROM file_outages o
    JOIN unused_files u ON u.file_name = o.file_name AND reason = 'unknown_id'
    JOIN file_outages c USING (start_date, end_date)
    JOIN source_discovery s ON s.file_name = c.file_name
    GROUP BY o.file_name, site_id, kind, o.n_gaps, c.n_gaps
)
SELECT file_name,
       row_number() OVER (PARTITION BY file_name ORDER BY similarity DESC, site_id, kind)::INT AS match_rank,
       site_id, kind, n_shared, similarity
FROM scored QUALIFY match_rank <= 3
