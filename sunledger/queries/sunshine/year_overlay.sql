-- uses: monthly_series
SELECT source, source_id, year(month_start)::INT AS year, month(month_start)::INT AS month, amount
FROM monthly_series WHERE amount IS NOT NULL
