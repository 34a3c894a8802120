-- Uses: core_resample
SELECT flight_id, ts, lat_gin, lon_gin, alt_gin, o3_teco, rh_liq,
    CASE WHEN alt_gin BETWEEN 9000 AND 9400 THEN 1 WHEN alt_gin BETWEEN 9400 AND 9600 THEN 2
        WHEN alt_gin > 10000 THEN 3 ELSE 0 END AS alt_class,
    abs(alt_gin - lag(alt_gin, 2) OVER (PARTITION BY flight_id ORDER BY ts)) < 20 AS is_level,
    floor(alt_gin / 200)::BIGINT * 200 AS alt_bin,
    round_even(alt_gin / 1000, 0)::BIGINT * 1000 AS alt_band,
    alt_gin < 10000 AS below_10km
FROM core_resample
WHERE flight_id NOT IN (SELECT flight_id FROM flight_list WHERE test_flight)
