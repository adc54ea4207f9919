-- The date, time and value field of each line below a header, unquoted; empty if absent.
SELECT file_name, line_no, line_text,
       concat(fields[4]) AS date_text, concat(fields[5]) AS time_text,
       concat(fields[10]) AS value_text
FROM (
    SELECT *, [if(regexp_full_match(f, '".*"'), replace(f[2:-2], '""', '"'), f)
               FOR f IN regexp_extract_all(line_text || ';', '("(?:[^"]|"")*"|[^;]*);', 1)] AS fields
    FROM export_lines WHERE line_no <> 1
)
