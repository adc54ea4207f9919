-- uses: monthly_totals
SELECT site_id, kind, month_start, mwh FROM monthly_totals
