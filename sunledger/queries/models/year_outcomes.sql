-- uses: readings
-- The dates of the year-end forecasts, with what each year had given by then and what it still gave.
WITH days AS (
    SELECT site_id, kind, ts::DATE AS day, count(*) >= 92 AS is_full, sum(kwh) / 1000 AS mwh
    FROM readings GROUP BY ALL
), dates AS (
    SELECT last_day(day) + 1 AS forecast_date FROM days WHERE forecast_date < DATE '2024-04-15'
    UNION SELECT DATE '2024-04-15'
), seen AS (
    SELECT *, make_date(year(forecast_date), 12, 31) - forecast_date + 1 AS n_rest,
           is_full AND day - forecast_date BETWEEN 0 AND n_rest - 1 AS counts
    FROM days, dates
)
SELECT site_id, kind, forecast_date,
       sum(if(day < forecast_date AND year(day) = year(forecast_date), mwh, 0)) AS to_date_mwh,
       if(10 * count(*) FILTER (counts) >= 9 * n_rest, n_rest * avg(mwh) FILTER (counts), NULL) AS actual_mwh
FROM seen GROUP BY site_id, kind, forecast_date, n_rest
HAVING count(*) FILTER (is_full AND forecast_date - day BETWEEN 1 AND 28) >= 14
