-- uses: export_fields
-- Each line's stripped fields, with its stamp and value where these are usable.
WITH stripped AS (
    SELECT file_name, line_no, line_text,
           regexp_replace(COLUMNS('(date|time|value)_text'),
                          '^[\t-\r\x1C-\x1F\x85\pZ]+|[\t-\r\x1C-\x1F\x85\pZ]+$', '', 'g')
    FROM export_fields
)
SELECT *,
       coalesce(regexp_matches(date_text, '^\d\d\.\d\d\.\d{4}'), false) AS is_dated,
       CASE WHEN regexp_full_match(date_text, '\d\d\.\d\d\.\d{4}') AND date_text NOT LIKE '%0000'
             AND regexp_full_match(time_text, '([01]?\d|2[0-3]):[0-5]?\d:[0-5]?\d')
            THEN try_strptime(date_text || ' ' || time_text, '%d.%m.%Y %H:%M:%S') END AS ts,
       try_cast(replace(value_text, ',', '.') AS DOUBLE) AS number,
       CASE WHEN regexp_full_match(value_text, '[+-]?(\d+[.,]?\d*|[.,]\d+)([eE][+-]?\d+)?')
             AND isfinite(number) THEN number END AS kwh
FROM stripped
