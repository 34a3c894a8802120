-- Uses: airborne_readings
WITH fast AS (
    SELECT flight_id, time_bucket(INTERVAL 10 SECOND, ts) AS ts,
        avg(value) FILTER (name = 'LAT_GIN') AS lat_gin,
        avg(value) FILTER (name = 'LON_GIN') AS lon_gin,
        avg(value) FILTER (name = 'ALT_GIN') AS alt_gin,
        avg(value) FILTER (name = 'PS_RVSM') AS ps_rvsm,
        avg(value) FILTER (name = 'PS_RVSM_FLAG') AS ps_rvsm_flag,
        avg(value) FILTER (name = 'TAT_ND_R') AS tat_nd_r,
        avg(value) FILTER (name = 'TAT_ND_R_FLAG') AS tat_nd_r_flag
    FROM airborne_readings
    WHERE rate_group = 'sps32' AND name IN (
        'LAT_GIN', 'LON_GIN', 'ALT_GIN', 'PS_RVSM', 'PS_RVSM_FLAG', 'TAT_ND_R', 'TAT_ND_R_FLAG'
    )
    GROUP BY 1, 2
), slow AS (
    SELECT flight_id, time_bucket(INTERVAL 10 SECOND, ts) AS ts,
        avg(value) FILTER (name = 'O3_TECO') AS o3_teco,
        avg(value) FILTER (name = 'RH_LIQ') AS rh_liq
    FROM airborne_readings
    WHERE rate_group = 'Time'
    GROUP BY 1, 2
)
SELECT * FROM fast LEFT JOIN slow USING (flight_id, ts)
