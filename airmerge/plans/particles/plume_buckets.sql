-- The buckets of raised black carbon. Those of one unbroken chain share their value of `chain`.
-- Uses: tidy_black_carbon
WITH excesses AS (
    SELECT a.flight_id, a.ts, a.mass_bc_ugm3, a.mass_bc_ugm3 - median(b.mass_bc_ugm3) AS excess
    FROM tidy_black_carbon a
    JOIN tidy_black_carbon b ON a.flight_id = b.flight_id AND abs(epoch(a.ts) - epoch(b.ts)) <= 300
    GROUP BY 1, 2, 3
)
SELECT *, epoch(ts) - 10 * row_number() OVER (PARTITION BY flight_id ORDER BY ts) AS chain
FROM excesses
WHERE round(excess, 9) > 0.05
