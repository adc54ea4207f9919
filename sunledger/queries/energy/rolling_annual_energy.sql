-- uses: monthly_totals
SELECT site_id, kind, a.month_start, sum(b.mwh) AS mwh_12m,
       count(*) FILTER (b.n_readings > 0) AS n_months_with_data, count(*) = 12 AS is_full_window
FROM monthly_totals a JOIN monthly_totals b USING (site_id, kind)
WHERE date_diff('month', b.month_start, a.month_start) BETWEEN 0 AND 11
GROUP BY site_id, kind, a.month_start
