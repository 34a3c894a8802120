-- Uses: current_files
SELECT current_files.*, start_ts, end_ts
FROM current_files
LEFT JOIN (
    SELECT flight_id, min(ts) AS start_ts, max(ts) AS end_ts
    FROM wheel_states
    WHERE airborne AND file_id IN (SELECT file_id FROM current_files)
    GROUP BY flight_id
) USING (flight_id)
