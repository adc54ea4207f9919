-- uses: monthly_totals, annual_energy
SELECT y.site_id, y.kind, year, month::INT AS month, m.mwh
FROM (SELECT site_id, kind, year, unnest(range(1, 13)) AS month FROM annual_energy) y
LEFT JOIN monthly_totals m
  ON m.site_id = y.site_id AND m.kind = y.kind AND month_start = make_date(year, month, 1)
