-- Uses: long_readings, flown_flights
WITH faults AS (
    SELECT *,
        CASE
            WHEN file_id NOT IN (SELECT file_id FROM current_files) THEN 'superseded'
            WHEN (ts BETWEEN start_ts AND end_ts) IS NOT TRUE THEN 'not_airborne'
            WHEN value IS NULL THEN 'missing'
            WHEN source = 'nox_readings' AND name IN ('no_mr', 'no2_mr') AND abs(value) > 1e6
                THEN 'spike'
        END AS fault
    FROM long_readings LEFT JOIN flown_flights USING (flight_id)
), numbered AS (
    SELECT *, row_number() OVER (PARTITION BY source, flight_id, ts, name, value, fault) AS copy_no
    FROM faults
)
SELECT source, flight_id, name,
    coalesce(fault, if(copy_no = 1, 'accepted', 'repeat')) AS outcome,
    count(*) AS n_rows, min(ts) AS first_ts, max(ts) AS last_ts
FROM numbered
GROUP BY ALL
