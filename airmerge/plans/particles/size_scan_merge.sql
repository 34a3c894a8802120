-- Uses: size_moments, take_off_days, core_resample
WITH timed AS (
    SELECT path, scan, total_number, volume, mean_diameter,
        try(midnight + to_microseconds(round(t * 1e6)::BIGINT)) AS scan_ts
    FROM size_moments
    JOIN size_scan_read USING (path, scan)
    JOIN particle_file_catalog USING (path)
    JOIN take_off_days USING (label)
), placed AS (
    FROM timed JOIN flown_flights ON scan_ts BETWEEN start_ts AND end_ts
)
SELECT c.flight_id, ts, alt_gin, path, scan, scan_ts, total_number, volume, mean_diameter
FROM core_resample c
LEFT JOIN placed p ON c.flight_id = p.flight_id AND scan_ts BETWEEN ts - INTERVAL 60 SECOND AND ts
QUALIFY row_number() OVER (PARTITION BY c.flight_id, ts ORDER BY scan_ts DESC, path, scan) = 1
