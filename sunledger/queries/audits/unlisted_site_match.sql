-- uses: daily_totals, named_series
WITH full_days AS (
    SELECT * FROM daily_totals JOIN sites USING (site_id) WHERE n_readings >= 92
), scored AS (
    SELECT i.site_id, p.site_id AS production_site_id, count(*) AS n_days, corr(i.kwh, p.kwh) AS correlation
    FROM (SELECT * FROM full_days ANTI JOIN named_series USING (site_id, kind)) i
    JOIN full_days p USING (location_id, reading_date)
    WHERE i.kind = 'injection' AND p.kind = 'production'
    GROUP BY ALL HAVING count(*) >= 7 AND min(i.kwh) < max(i.kwh) AND min(p.kwh) < max(p.kwh)
)
SELECT site_id, row_number() OVER ranking::INT AS match_rank, production_site_id, n_days, correlation
FROM scored
WINDOW ranking AS (PARTITION BY site_id ORDER BY round(correlation, 6) DESC, production_site_id)
QUALIFY match_rank <= 3
