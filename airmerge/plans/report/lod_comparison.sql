-- Uses: nox_detection_series
SELECT resolution, flight_id, ts, species, if(s < 36000, 'A', 'B') AS segment,
    s - if(s < 36000, 35500, 40500) AS offset_s,
    mr, u, lod, mr - u AS mr_low, mr + u AS mr_high, mr - u < lod AS below_lod
FROM (
    SELECT *, epoch_us(ts) % 86400000000 / 1e6 AS s
    FROM (
        SELECT '10hz' AS resolution, flight_id, ts, species, mr_raw AS mr, u, lod FROM nox_ticks
        UNION ALL SELECT '10s', flight_id, ts, species, mr, u, lod FROM nox_detection_series
    )
)
WHERE (s > 35500 AND s < 36000 OR s > 40500 AND s <= 41000) AND mr + u + lod IS NOT NULL
    AND flight_id NOT IN (SELECT flight_id FROM flight_list WHERE test_flight)
