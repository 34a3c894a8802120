-- Uses: report_base, nox_resample, gas_resample
SELECT flight_id, ts, unnest(['alt_gin', 'o3_teco', 'rh_liq', 'ch4_drymole', 'nox_mr']) AS name,
    (epoch(ts) - epoch(min(ts) OVER (PARTITION BY flight_id)))::BIGINT AS elapsed_s,
    unnest([
        'Altitude / m', 'O<sub>3</sub> / ppbv', 'Relative Humidity / %', 'CH<sub>4</sub> / ppbv',
        'NO<sub>x</sub> / pptv'
    ]) AS label,
    unnest([alt_gin, o3_teco, rh_liq, ch4_drymole, no_mr + no2_mr]) AS value
FROM report_base
LEFT JOIN nox_resample USING (flight_id, ts)
LEFT JOIN gas_resample USING (flight_id, ts)
WHERE alt_gin > 6000
