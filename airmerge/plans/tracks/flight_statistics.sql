-- Uses: position_fixes
WITH steps AS (
    SELECT *, alt - lag(alt) OVER along AS rise,
        2 * 6371 * asin(array_distance(p, coalesce(lag(p) OVER along, p)) / 2) AS km
    FROM (
        SELECT *, array_value(
            cos(radians(lat)) * cos(radians(lon)), cos(radians(lat)) * sin(radians(lon)),
            sin(radians(lat))
        ) AS p
        FROM position_fixes
    )
    WINDOW along AS (PARTITION BY flight_id ORDER BY ts)
)
SELECT flight_id, count(*) AS n_fixes, (epoch_us(end_ts) - epoch_us(start_ts)) / 1e6 AS airborne_s,
    sum(km) AS distance_km, sum(if(rise > 0, rise, 0)) AS climb_m, max(alt) AS max_alt,
    min(lat) AS min_lat, max(lat) AS max_lat, min(lon) AS min_lon, max(lon) AS max_lon
FROM steps JOIN flown_flights USING (flight_id)
GROUP BY ALL
