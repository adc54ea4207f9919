-- uses: parsed_lines
SELECT file_name, line_no, date_text, time_text, value_text FROM parsed_lines WHERE is_dated
