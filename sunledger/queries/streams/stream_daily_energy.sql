-- uses: daily_totals
SELECT site_id, kind, reading_date, n_readings, kwh, 4 * max_kwh AS peak_kw,
       sum(kwh) OVER so_far AS month_to_date_kwh
FROM daily_totals
WINDOW so_far AS (PARTITION BY site_id, kind, date_trunc('month', reading_date) ORDER BY reading_date)
