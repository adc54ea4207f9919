-- uses: readings
WITH seasons(season, months) AS (
    VALUES ('heating', [10, 11, 12, 1, 2, 3]), ('Plein été', [5, 6, 7, 8]), ('holidays', [7, 8, 12])
), means AS (
    SELECT site_id, kind, season, (hour(ts) * 4 + minute(ts) // 15)::INT AS slot, 4 * avg(kwh) AS kw
    FROM readings JOIN seasons ON list_contains(months, month(ts)::INT)
    GROUP BY 1, 2, 3, 4
), cells AS (
    SELECT site_id, kind, season, unnest(range(96))::INT AS slot
    FROM (SELECT DISTINCT site_id, kind FROM readings), seasons
)
SELECT site_id, kind, season, slot, coalesce(kw, 0) AS kw,
       if(files.production IS NOT NULL, '#1f6f8b', '#c8553d') AS site_colour
FROM cells JOIN sites USING (site_id) LEFT JOIN means USING (site_id, kind, season, slot)
