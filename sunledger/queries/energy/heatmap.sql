-- uses: calendar_features, heatmap_year
WITH cells AS (
    SELECT site_id, kind, year, month, day_of_year, unnest(range(24))::INT AS hour
    FROM calendar_features JOIN heatmap_year USING (site_id, kind, year)
    GROUP BY site_id, kind, year, month, day_of_year
)
SELECT site_id, kind, year, month, day_of_year, hour, avg(kwh) AS mean_kwh
FROM cells LEFT JOIN calendar_features USING (site_id, kind, year, month, day_of_year, hour)
GROUP BY ALL
