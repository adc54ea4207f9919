-- uses: counted_stamps
-- Stamp by stamp, exact values first among equals: the mean of the Kaplan-Meier distribution, with
-- the mass that is left over put on the largest value.
WITH observed AS (
    SELECT installation_id, building_no, if(isodow(ts) <= 5, 'weekday', 'weekend') AS day_type,
           hour(ts)::INTEGER AS hour, round(4 * (production - injection), 6) AS kw,
           injection > 0 AS is_exact
    FROM counted_stamps WHERE production > 0 AND injection <= production
), ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY installation_id, building_no, day_type, hour ORDER BY kw DESC, is_exact
    ) AS at_risk
    FROM observed
), weighed AS (
    SELECT *, (is_exact OR at_risk = 1)::DOUBLE / at_risk * coalesce(
        product(1 - is_exact::DOUBLE / at_risk) OVER (
            PARTITION BY installation_id, building_no, day_type, hour ORDER BY at_risk DESC
            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
        ), 1) AS mass
    FROM ranked
)
SELECT installation_id, building_no, day_type, hour, count(*) FILTER (is_exact) AS n_exact,
       count(*) FILTER (NOT is_exact) AS n_censored, sum(mass * kw) AS demand_kw
FROM weighed GROUP BY ALL
