-- The stripped lines of the irradiance files, with their stripped fields.
SELECT location_id, line_no,
       regexp_replace(line_text, '^[\t-\r\x1C-\x1F\x85\pZ]+', '') AS text,
       [regexp_replace(f, '^[\t-\r\x1C-\x1F\x85\pZ]+|[\t-\r\x1C-\x1F\x85\pZ]+$', '', 'g')
        FOR f IN string_split(line_text, ',')] AS fields
FROM irradiance_lines
