-- Uses: report_base
WITH cruising AS (
    SELECT *, array_value(
        cos(radians(lat_gin)) * cos(radians(lon_gin)),
        cos(radians(lat_gin)) * sin(radians(lon_gin)), sin(radians(lat_gin))
    ) AS p
    FROM report_base
    WHERE lat_gin + lon_gin IS NOT NULL AND alt_gin > 8000
), candidates AS (
    SELECT a.flight_id, a.ts, b.flight_id AS other_flight, b.ts AS other_ts,
        2 * 6371000 * asin(array_distance(a.p, b.p) / 2) AS distance_m,
        a.alt_gin, b.alt_gin AS other_alt, a.o3_teco, b.o3_teco AS other_o3
    FROM cruising a
    JOIN cruising b ON epoch(b.ts) BETWEEN epoch(a.ts) - 21600 AND epoch(a.ts) + 21600
    WHERE a.flight_id <> b.flight_id AND distance_m <= 2000
)
SELECT flight_id, ts, count(*) OVER (PARTITION BY flight_id, ts) AS n_candidates,
    * EXCLUDE (flight_id, ts)
FROM candidates
QUALIFY row_number() OVER (
    PARTITION BY flight_id, ts ORDER BY round(distance_m, 3), other_ts, other_flight
) = 1
