-- Uses: long_readings, flown_flights
SELECT *
FROM long_readings JOIN flown_flights USING (flight_id)
WHERE ts BETWEEN start_ts AND end_ts AND file_id IN (SELECT file_id FROM current_files)
