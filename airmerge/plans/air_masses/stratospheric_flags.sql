-- Uses: report_base, gas_resample
SELECT flight_id, ts, alt_gin, o3_teco, rh_liq, ch4_drymole,
    o3_teco > 300 AND rh_liq < 20 AS is_stratospheric,
    is_stratospheric AND ch4_drymole < 1900 AS is_confirmed
FROM report_base LEFT JOIN gas_resample USING (flight_id, ts)
