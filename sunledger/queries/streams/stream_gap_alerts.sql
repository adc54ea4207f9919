-- uses: gap_runs
SELECT * FROM gap_runs WHERE n_slots >= 192
