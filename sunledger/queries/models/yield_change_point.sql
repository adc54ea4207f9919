-- uses: site_days
WITH splits AS (
    SELECT site_id, reading_date AS change_date,
           count(*) OVER earlier AS n_before, count(*) OVER later AS n_after,
           avg(kwh / sun) OVER earlier AS yield_before, avg(kwh / sun) OVER later AS yield_after,
           n_before * var_pop(kwh / sun) OVER earlier + n_after * var_pop(kwh / sun) OVER later AS deviation
    FROM site_days WHERE sun >= 0.2
    WINDOW history AS (PARTITION BY site_id ORDER BY reading_date),
           earlier AS (history ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
           later AS (history ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)
)
SELECT site_id, n_before + n_after AS n_days, change_date, yield_before, yield_after
FROM splits WHERE n_before >= 7 AND n_after >= 7
QUALIFY row_number() OVER (PARTITION BY site_id ORDER BY round(deviation, 9), change_date) = 1
