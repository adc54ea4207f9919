-- uses: heatmap
SELECT site_id, kind, coalesce(quantile_cont(mean_kwh, 0.98) FILTER (mean_kwh > 0), 1.0) AS p98,
       count(mean_kwh) < count(*) AS has_missing
FROM heatmap GROUP BY site_id, kind
