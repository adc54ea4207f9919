-- uses: gap_runs
SELECT site_id, kind,
       row_number() OVER (PARTITION BY site_id, kind ORDER BY days DESC, gap_start)::INT AS gap_rank,
       gap_start::DATE AS start_date, gap_end::DATE AS end_date, days
FROM (SELECT *, round_even(10 * n_slots / 96, 0) / 10 AS days FROM gap_runs WHERE n_slots >= 192)
