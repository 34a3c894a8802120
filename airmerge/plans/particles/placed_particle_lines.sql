-- Aerosol and black carbon lines with their time and every flight that was airborne then.
-- Uses: aerosol_file_read, black_carbon_file_read, take_off_days
SELECT timed.*, flight_id
FROM (
    SELECT *, try(midnight + to_microseconds(round(seconds * 1e6)::BIGINT)) AS ts
    FROM (
        SELECT 'AMS' AS instrument, * FROM aerosol_file_read
        UNION ALL BY NAME
        SELECT 'SP2' AS instrument, * FROM black_carbon_file_read
    )
    LEFT JOIN take_off_days USING (label)
) timed
LEFT JOIN flown_flights ON ts BETWEEN start_ts AND end_ts
