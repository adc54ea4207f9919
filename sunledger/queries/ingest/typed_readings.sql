-- uses: parsed_lines
SELECT file_name, line_no, ts, kwh FROM parsed_lines WHERE ts IS NOT NULL AND kwh IS NOT NULL
