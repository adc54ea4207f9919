-- uses: irradiance_csv_scan
SELECT *, irr_wm2 / 1000 AS kwh_m2
FROM (SELECT * REPLACE (if(irr_wm2 < 0, 0, irr_wm2) AS irr_wm2) FROM irradiance_csv_scan)
