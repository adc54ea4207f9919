-- uses: monthly_totals
SELECT kind, year(month_start)::INT AS year, sum(mwh) AS total_mwh,
       count(DISTINCT site_id) FILTER (n_readings > 0) AS n_series, year(month_start) = 2024 AS is_partial
FROM monthly_totals SEMI JOIN sites USING (site_id) GROUP BY ALL
