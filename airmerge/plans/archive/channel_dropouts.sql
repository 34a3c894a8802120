-- Uses: airborne_readings
WITH marks AS (
    SELECT source, flight_id, name, ts FROM airborne_readings WHERE value IS NOT NULL
    UNION SELECT source, flight_id, name, start_ts FROM airborne_readings
    UNION SELECT source, flight_id, name, end_ts FROM airborne_readings
)
SELECT source, flight_id, name, ts AS gap_start,
    lead(ts) OVER (PARTITION BY source, flight_id, name ORDER BY ts) AS gap_end,
    (epoch_us(gap_end) - epoch_us(ts)) / 1e6 AS gap_s
FROM marks
QUALIFY gap_s > 10
