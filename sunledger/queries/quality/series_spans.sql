-- uses: readings
-- Each series' first and last stamp, its counts and its grade.
SELECT site_id, kind, min(ts) AS first_ts, max(ts) AS last_ts,
       (epoch_us(last_ts) - epoch_us(first_ts)) // 900000000 + 1 AS expected,
       count(*) AS present,
       round_even(10000 * (expected - present) / expected, 0) / 100 AS pct_missing,
       CASE WHEN pct_missing < 2 THEN 'good' WHEN pct_missing < 15 THEN 'warn' ELSE 'bad' END AS grade
FROM readings GROUP BY site_id, kind
