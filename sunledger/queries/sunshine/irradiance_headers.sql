-- uses: irradiance_texts
-- Each file's first header and the value column in it.
SELECT location_id, line_no AS header_line,
       list_position([starts_with(f, 'G(') FOR f IN fields], true) AS value_position,
       fields[value_position] AS value_column
FROM irradiance_texts WHERE starts_with(text, 'time,')
QUALIFY row_number() OVER (PARTITION BY location_id ORDER BY line_no) = 1
