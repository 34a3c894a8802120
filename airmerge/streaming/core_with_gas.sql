-- Uses: core_resample, gas_resample
SELECT flight_id, ts, alt_gin, o3_teco, rh_liq, co2_drymole, ch4_drymole,
    o3_teco > 300 AND rh_liq < 20 AND ch4_drymole < 1900 AS is_confirmed
FROM core_resample LEFT JOIN gas_resample USING (flight_id, ts)
