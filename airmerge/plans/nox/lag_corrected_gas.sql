-- Uses: shifted_gas_readings
SELECT flight_id, time_bucket(INTERVAL 10 SECOND, ts) AS ts, lag_s,
    avg(co2_drymole) AS co2_drymole, avg(ch4_drymole) AS ch4_drymole
FROM shifted_gas_readings
GROUP BY 1, 2, 3
