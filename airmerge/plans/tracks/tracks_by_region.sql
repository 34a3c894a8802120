-- Uses: region_assignment
SELECT flight_id, region, count(*) AS n_points, min(ts) AS start_ts, max(ts) AS end_ts,
    list(lon_gin ORDER BY ts) AS lons, list(lat_gin ORDER BY ts) AS lats
FROM region_assignment
WHERE region IS NOT NULL
GROUP BY ALL
