-- uses: source_discovery, meter_ingest
SELECT site_id, kind, file_name,
       CASE WHEN file_name IS NULL THEN 'missing'
            WHEN count(ts) = 0 THEN 'failed'
            ELSE 'loaded' END AS status,
       count(ts) AS n_readings,
       strftime(min(ts), '%Y-%m') AS first_month, strftime(max(ts), '%Y-%m') AS last_month
FROM source_discovery LEFT JOIN meter_ingest USING (site_id, kind)
GROUP BY site_id, kind, file_name
