-- uses: readings
SELECT * FROM (
    SELECT site_id, kind, unnest(generate_series(min(ts), max(ts), INTERVAL 15 MINUTE)) AS ts
    FROM readings GROUP BY site_id, kind
) ANTI JOIN readings USING (site_id, kind, ts)
