-- Uses: report_base, nox_resample
SELECT floor(lat_gin * 16)::BIGINT AS lat_cell, floor(lon_gin * 16)::BIGINT AS lon_cell, alt_band,
    count(*) AS n_buckets, count(DISTINCT flight_id) AS n_flights,
    avg(no_mr + no2_mr) AS mean_nox, median(no_mr + no2_mr) AS median_nox, avg(o3_teco) AS mean_o3
FROM report_base JOIN nox_resample USING (flight_id, ts)
WHERE lat_gin + lon_gin + alt_gin + no_mr + no2_mr IS NOT NULL
GROUP BY ALL
