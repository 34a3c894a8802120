-- Uses: report_base, nox_resample
WITH chains AS (
    SELECT *, epoch(ts) - 10 * row_number() OVER (PARTITION BY flight_id ORDER BY ts) AS chain
    FROM report_base LEFT JOIN nox_resample USING (flight_id, ts)
    WHERE is_level
), voted AS (
    SELECT *, count(*) OVER (PARTITION BY flight_id, chain, alt_class) AS votes FROM chains
)
SELECT flight_id, row_number() OVER (PARTITION BY flight_id ORDER BY min(ts)) AS leg_no,
    min(ts) AS start_ts, max(ts) AS end_ts, count(*) AS n_buckets,
    first(alt_class ORDER BY votes DESC, alt_class) AS alt_class,
    avg(alt_gin) AS mean_alt, avg(o3_teco) AS mean_o3, avg(no_mr) AS mean_no,
    avg(no2_mr) AS mean_no2
FROM voted
GROUP BY flight_id, chain
HAVING count(*) >= 6
