-- uses: typed_readings
-- The first usable line of each file and stamp.
SELECT * FROM typed_readings QUALIFY row_number() OVER (PARTITION BY file_name, ts ORDER BY line_no) = 1
