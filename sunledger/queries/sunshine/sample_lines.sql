-- uses: irradiance_texts, irradiance_headers
-- The sample lines below each header, of usable and unusable files alike.
SELECT location_id, line_no,
       CASE WHEN text[1:4] <> '0000' AND text[10:11] <= '23'
            THEN try_strptime(text[1:13], '%Y%m%d:%H%M') END AS ts,
       CASE WHEN regexp_full_match(fields[value_position], '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
             AND isfinite(try_cast(fields[value_position] AS DOUBLE))
            THEN fields[value_position]::DOUBLE END AS irr_wm2
FROM irradiance_texts JOIN irradiance_headers USING (location_id)
WHERE line_no > header_line AND value_column IS NOT NULL AND regexp_matches(text, '^\d{8}:\d{4},')
