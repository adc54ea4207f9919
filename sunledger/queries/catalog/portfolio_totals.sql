SELECT count(*) AS n_installations,
       sum(brief.kwp) FILTER (isfinite(brief.kwp)) AS kwp,
       sum(brief.area_m2)::BIGINT AS area_m2,
       sum(brief.kwh_per_year) / 1000 AS mwh_per_year,
       sum(brief.cost_chf)::BIGINT AS cost_chf
FROM installations
