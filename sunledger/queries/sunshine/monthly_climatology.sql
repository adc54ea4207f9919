-- uses: monthly_series
SELECT source, source_id, month, if(count(month_start) = 0, 0, avg(amount)) AS mean_amount
FROM (
    SELECT source, source_id, unnest(range(1, 13))::INT AS month
    FROM monthly_series GROUP BY source, source_id
)
LEFT JOIN (SELECT *, month(month_start)::INT AS month FROM monthly_series) USING (source, source_id, month)
GROUP BY source, source_id, month
