-- uses: meter_ingest, exported_months, catalogued
WITH verdicts AS (
    SELECT site_id, count(*) FILTER (i.kwh > p.kwh) > count(*) FILTER (i.kwh < p.kwh) AS is_swapped
    FROM meter_ingest i JOIN meter_ingest p USING (site_id, ts)
    WHERE i.kind = 'injection' AND p.kind = 'production' GROUP BY site_id
)
SELECT site_id, if(is_swapped, if(m.kind = 'injection', 'production', 'injection'), m.kind) AS kind,
       year, file_id, is_swapped IS TRUE AS swapped, sum(mwh) AS mwh
FROM exported_months m JOIN catalogued USING (site_id, kind) LEFT JOIN verdicts USING (site_id)
GROUP BY ALL
