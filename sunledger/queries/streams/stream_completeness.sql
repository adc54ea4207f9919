-- uses: series_spans
SELECT * FROM series_spans
