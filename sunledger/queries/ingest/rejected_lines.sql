-- uses: parsed_lines, file_readings
SELECT file_name, line_no,
       CASE WHEN NOT is_dated THEN 'no_date'
            WHEN ts IS NULL THEN 'bad_timestamp'
            WHEN kwh IS NULL THEN 'bad_value'
            ELSE 'duplicate' END AS reason,
       line_text
FROM parsed_lines ANTI JOIN file_readings USING (file_name, line_no)
