-- uses: counted_stamps
-- Each battery is replayed from its first stamp to the end of each year. A state is the list
-- [charge, taken, given], and a step is [surplus, lack, whether it lies in that year].
WITH demands AS (
    SELECT installation_id, building_no, avg(production - injection) AS demand
    FROM counted_stamps WHERE injection > 0 AND injection <= production GROUP BY ALL
), years AS (
    SELECT installation_id, building_no, year(ts)::INTEGER AS year, sum(injection) AS injection_kwh
    FROM counted_stamps GROUP BY ALL
), histories AS (
    SELECT installation_id, building_no, year, injection_kwh,
           list([injection, if(injection > 0, 0, greatest(demand - production, 0)),
                 (year(ts) = year)::DOUBLE] ORDER BY ts) AS steps
    FROM years JOIN demands USING (installation_id, building_no)
    JOIN counted_stamps USING (installation_id, building_no)
    WHERE year(ts) <= year GROUP BY installation_id, building_no, year, injection_kwh
), replayed AS (
    SELECT * EXCLUDE (steps), list_reduce(steps, lambda state, step: [
        least(state[1] + 0.9 * step[1], capacity_kwh) - least(step[2], state[1]),
        state[2] + step[3] * least(step[1], (capacity_kwh - state[1]) / 0.9),
        state[3] + step[3] * least(step[2], state[1])
    ], [0, 0, 0]::DOUBLE[]) AS final
    FROM histories, (VALUES (10), (25), (50), (100)) AS sizes(capacity_kwh)
)
SELECT installation_id, building_no, capacity_kwh, year, injection_kwh, final[2] AS taken_kwh,
       final[3] AS given_kwh, 0.24 * given_kwh - 0.12 * taken_kwh AS gain_chf
FROM replayed
