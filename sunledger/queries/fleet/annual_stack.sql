-- uses: annual_site_grid
SELECT site_id, kind, year, mwh, sum(mwh) OVER stack - mwh AS stack_bottom, sum(mwh) OVER stack AS stack_top
FROM annual_site_grid JOIN sites USING (site_id)
WINDOW stack AS (PARTITION BY kind, year ORDER BY site_order, site_id)
