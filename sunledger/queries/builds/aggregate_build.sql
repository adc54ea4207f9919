-- uses: series_summary
SELECT * EXCLUDE (location_id) FROM series_summary SEMI JOIN sites USING (site_id)
