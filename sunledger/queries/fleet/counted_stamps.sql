-- uses: shared_stamps
-- Negative readings count as 0.
SELECT * REPLACE (greatest(production, 0) AS production, greatest(injection, 0) AS injection)
FROM shared_stamps
