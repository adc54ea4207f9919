-- uses: completeness, significant_gaps
SELECT completeness.*, coalesce(gaps, []) AS gaps
FROM completeness LEFT JOIN (
    SELECT site_id, kind, list(struct_pack(start_date, end_date, days) ORDER BY gap_rank) AS gaps
    FROM significant_gaps GROUP BY site_id, kind
) USING (site_id, kind)
