-- uses: readings, numbered_buildings
WITH surplus AS (
    SELECT installation_id, year(ts)::INT AS year, sum(greatest(kwh, 0)) AS injection_kwh
    FROM (SELECT DISTINCT installation_id, injection_site FROM numbered_buildings)
    JOIN readings ON site_id = injection_site AND kind = 'injection'
    GROUP BY 1, 2
), stamps AS (
    SELECT installation_id, year(i.ts)::INT AS year,
           isodow(i.ts) <= 5 AND hour(i.ts) BETWEEN 7 AND 21 AS is_peak,
           greatest(greatest(p.kwh, 0) - greatest(i.kwh, 0), 0) AS used
    FROM (SELECT DISTINCT installation_id, injection_site, production_site FROM numbered_buildings)
    JOIN readings i ON i.site_id = injection_site AND i.kind = 'injection'
    JOIN readings p ON p.site_id = production_site AND p.kind = 'production' AND p.ts = i.ts
), valued AS (
    SELECT installation_id, year, injection_kwh,
           coalesce(sum(used) FILTER (is_peak), 0) AS peak_kwh,
           coalesce(sum(used) FILTER (NOT is_peak), 0) AS offpeak_kwh,
           injection_kwh * if(year < 2023, 0.10, 0.14) + peak_kwh * 0.25 + offpeak_kwh * 0.15
               AS revenue_chf
    FROM surplus LEFT JOIN stamps USING (installation_id, year)
    GROUP BY 1, 2, 3
)
SELECT valued.*, 100 * sum(revenue_chf) OVER (PARTITION BY installation_id ORDER BY year)
           / nullif(greatest(brief.cost_chf::DOUBLE - brief.subsidy_chf, 0), 0) AS recovered_pct
FROM valued JOIN installations USING (installation_id)
