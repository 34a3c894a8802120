-- Uses: airborne_readings
SELECT flight_id, ts, max(value) FILTER (name = 'LAT_GIN') AS lat,
    max(value) FILTER (name = 'LON_GIN') AS lon, max(value) FILTER (name = 'ALT_GIN') AS alt
FROM airborne_readings
WHERE rate_group = 'sps32'
GROUP BY 1, 2
HAVING lat + lon + alt IS NOT NULL
