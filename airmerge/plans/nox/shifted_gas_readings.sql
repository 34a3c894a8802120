-- Uses: inlet_lag
WITH biases AS (
    SELECT file_id, max(bias) FILTER (species = 'co2') AS co2,
        max(bias) FILTER (species = 'ch4') AS ch4
    FROM gas_calibrations
    WHERE isfinite(bias)
    GROUP BY file_id
)
SELECT flight_id, ts - to_seconds(coalesce(lag_s, 0)) AS ts, lag_s,
    if(isfinite(co2_drymole), co2_drymole - coalesce(co2, 0), NULL) AS co2_drymole,
    if(isfinite(ch4_drymole), ch4_drymole - coalesce(ch4, 0), NULL) AS ch4_drymole
FROM gas_readings
LEFT JOIN biases USING (file_id)
LEFT JOIN (FROM inlet_lag WHERE correlation >= 0.3) USING (flight_id)
WHERE ts IS NOT NULL AND file_id IN (SELECT file_id FROM current_files)
