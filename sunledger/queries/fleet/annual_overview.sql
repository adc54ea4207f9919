-- uses: annual_stack, annual_quality_flags
SELECT annual_stack.*, has_gap, is_partial
FROM annual_stack JOIN annual_quality_flags USING (site_id, kind, year)
