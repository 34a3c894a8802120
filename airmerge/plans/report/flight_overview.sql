-- Uses: report_base, nox_resample, gas_resample
SELECT flight_id, ts,
    unnest(['alt_gin', 'no_mr', 'no2_mr', 'co2_drymole', 'o3_teco', 'ch4_drymole']) AS name,
    (epoch(ts) - epoch(min(ts) OVER (PARTITION BY flight_id)))::BIGINT AS elapsed_s,
    unnest([
        'Altitude / m', 'NO / pptv', 'NO<sub>2</sub> / pptv', 'CO<sub>2</sub> / ppmv',
        'O<sub>3</sub> / ppbv', 'CH<sub>4</sub> / ppbv'
    ]) AS label,
    unnest([alt_gin, no_mr, no2_mr, co2_drymole, o3_teco, ch4_drymole]) AS value
FROM report_base
LEFT JOIN nox_resample USING (flight_id, ts)
LEFT JOIN gas_resample USING (flight_id, ts)
