-- uses: monthly_totals
SELECT site_id, month_start, if(n_readings > 0, mwh, NULL) AS mwh
FROM monthly_totals WHERE kind = 'production' AND year(month_start) BETWEEN 2018 AND 2023
WINDOW plant AS (PARTITION BY site_id)
QUALIFY month_start BETWEEN min(month_start) FILTER (n_readings > 0) OVER plant
                        AND max(month_start) FILTER (n_readings > 0) OVER plant
