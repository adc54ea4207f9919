-- uses: series_spans
SELECT site_id, kind, first_ts::DATE AS start_date, last_ts::DATE AS end_date, expected, present,
       expected - present AS missing, pct_missing
FROM series_spans
