-- Uses: nox_ticks
WITH means AS (
    SELECT flight_id, species, period_ms, epoch_ms(ts) // period_ms AS step, avg(mr) AS mr
    FROM (
        SELECT *, unnest([100, 200, 500, 1000, 2000, 5000, 10000, 30000, 60000]) AS period_ms
        FROM nox_ticks
        WHERE mr IS NOT NULL
    )
    GROUP BY ALL
)
SELECT flight_id, species, period_ms, count(*) AS n_pairs,
    sqrt(avg((a.mr - b.mr) ^ 2) / 2) AS deviation
FROM means a
JOIN (SELECT * REPLACE (step + 1 AS step) FROM means) b USING (flight_id, species, period_ms, step)
GROUP BY ALL
