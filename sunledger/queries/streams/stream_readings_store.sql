-- uses: readings
SELECT * FROM readings
