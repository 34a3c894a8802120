-- Uses: region_assignment, nox_resample
WITH gaps AS (
    SELECT *, epoch(ts) - epoch(lag(ts) OVER (PARTITION BY flight_id, region ORDER BY ts)) AS gap
    FROM region_assignment LEFT JOIN nox_resample USING (flight_id, ts)
    WHERE region IS NOT NULL
), visits AS (
    SELECT *,
        1 + count(*) FILTER (gap > 30) OVER (PARTITION BY flight_id, region ORDER BY ts) AS visit_no
    FROM gaps
)
SELECT flight_id, region, visit_no, min(ts) AS start_ts, max(ts) AS end_ts, count(*) AS n_buckets,
    avg(alt_gin) AS mean_alt, avg(no_mr) AS mean_no, avg(no2_mr) AS mean_no2
FROM visits
GROUP BY ALL
