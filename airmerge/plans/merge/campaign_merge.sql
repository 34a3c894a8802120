-- Uses: core_resample, nox_resample, gas_resample, tidy_aerosol, tidy_black_carbon
SELECT *
FROM core_resample
LEFT JOIN nox_resample USING (flight_id, ts)
LEFT JOIN gas_resample USING (flight_id, ts)
LEFT JOIN tidy_aerosol USING (flight_id, ts)
LEFT JOIN tidy_black_carbon USING (flight_id, ts)
