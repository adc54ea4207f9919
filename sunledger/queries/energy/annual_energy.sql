-- uses: monthly_totals
SELECT site_id, kind, year(month_start)::INT AS year, round(sum(mwh), 12) AS mwh
FROM monthly_totals GROUP BY ALL
