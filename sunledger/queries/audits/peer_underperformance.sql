-- uses: daily_totals
WITH relative_days AS (
    SELECT site_id, reading_date, location_id, kwh, kwh / median(kwh) OVER own_month AS relative_output
    FROM daily_totals JOIN sites USING (site_id)
    WHERE kind = 'production' AND n_readings >= 92 AND location_id IS NOT NULL
    WINDOW own_month AS (PARTITION BY site_id, date_trunc('month', reading_date))
    QUALIFY median(kwh) OVER own_month > 0
)
SELECT *, count(*) OVER peers AS n_peers, median(relative_output) OVER peers AS peer_median
FROM relative_days
WINDOW peers AS (PARTITION BY location_id, reading_date)
QUALIFY n_peers >= 3 AND relative_output < peer_median / 2
