-- uses: irradiance_headers, sample_lines
SELECT location_id,
       CASE WHEN header_line IS NULL THEN 'no_header'
            WHEN value_column IS NULL THEN 'no_value_column'
            WHEN count(ts) < count(line_no) THEN 'bad_timestamp'
            ELSE 'ok' END AS status,
       value_column,
       if(status = 'ok', count(ts), NULL) AS n_samples,
       if(status = 'ok', count(ts) - count(irr_wm2), NULL) AS n_unreadable,
       if(status = 'ok', count(*) FILTER (irr_wm2 < 0), NULL) AS n_negative,
       if(status = 'ok', count(ts) - count(DISTINCT ts), NULL) AS n_repeated
FROM (SELECT DISTINCT location_id FROM irradiance_lines)
LEFT JOIN irradiance_headers USING (location_id)
LEFT JOIN sample_lines USING (location_id)
GROUP BY location_id, header_line, value_column
