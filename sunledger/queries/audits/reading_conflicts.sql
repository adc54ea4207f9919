-- uses: valid_deliveries
SELECT site_id, kind, ts, count(*) AS n_deliveries, count(DISTINCT kwh + 0.0) AS n_values,
       arg_min(kwh, reading_id) AS kept_kwh, arg_max(kwh, reading_id) AS latest_kwh,
       min(kwh) AS min_kwh, max(kwh) AS max_kwh
FROM valid_deliveries GROUP BY site_id, kind, ts HAVING n_values > 1
