-- uses: calendar_features
SELECT * FROM calendar_features
