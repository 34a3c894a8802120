-- Uses: current_files
WITH calibrations AS (
    SELECT DISTINCT file_id, species,
        if(isfinite(bias), bias, NULL) AS bias, if(isfinite(uncert), uncert, NULL) AS uncert
    FROM gas_calibrations
)
SELECT flight_id, time_bucket(INTERVAL 10 SECOND, ts) AS ts,
    avg(if(isfinite(co2_drymole), co2_drymole, NULL) - coalesce(co2.bias, 0)) AS co2_drymole,
    avg(if(isfinite(ch4_drymole), ch4_drymole, NULL) - coalesce(ch4.bias, 0)) AS ch4_drymole,
    avg(co2_flag) AS co2_flag, avg(ch4_flag) AS ch4_flag,
    avg(co2.bias) AS co2_bias, avg(ch4.bias) AS ch4_bias,
    avg(co2.uncert) AS co2_uncert, avg(ch4.uncert) AS ch4_uncert
FROM gas_readings
LEFT JOIN (FROM calibrations WHERE species = 'co2') co2 USING (file_id)
LEFT JOIN (FROM calibrations WHERE species = 'ch4') ch4 USING (file_id)
WHERE ts IS NOT NULL AND file_id IN (SELECT file_id FROM current_files)
GROUP BY 1, 2
