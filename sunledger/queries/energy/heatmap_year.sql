-- uses: annual_energy
SELECT site_id, kind,
       coalesce(max(year) FILTER (mwh > 0 AND year < 2024), max(year) FILTER (mwh > 0), max(year)) AS year
FROM annual_energy GROUP BY site_id, kind
