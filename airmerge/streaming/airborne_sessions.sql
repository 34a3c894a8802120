-- Uses: current_files
WITH gaps AS (
    SELECT *, epoch_us(ts) - epoch_us(lag(ts) OVER (PARTITION BY flight_id ORDER BY ts)) AS gap
    FROM (
        SELECT DISTINCT flight_id, ts
        FROM wheel_states
        WHERE airborne AND file_id IN (SELECT file_id FROM current_files)
    )
), sessions AS (
    SELECT *, count(*) FILTER (gap > 15e6) OVER (PARTITION BY flight_id ORDER BY ts) AS session_no
    FROM gaps
)
SELECT flight_id, min(ts) AS start_ts, max(ts) AS end_ts, count(*) AS n_times
FROM sessions
GROUP BY flight_id, session_no
