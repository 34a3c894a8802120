-- Uses: plume_buckets, tidy_aerosol, gas_resample
SELECT flight_id, start_ts, tracer, count(*) AS n_pairs,
    regr_slope(value, mass_bc_ugm3) AS ratio, corr(value, mass_bc_ugm3) AS correlation
FROM (
    SELECT *, min(ts) OVER (PARTITION BY flight_id, chain) AS start_ts
    FROM plume_buckets
    LEFT JOIN tidy_aerosol USING (flight_id, ts)
    LEFT JOIN gas_resample USING (flight_id, ts)
)
UNPIVOT (value FOR tracer IN (org, so4, co2_drymole, ch4_drymole))
GROUP BY ALL
HAVING n_pairs >= 4 AND min(value) < max(value) AND min(mass_bc_ugm3) < max(mass_bc_ugm3)
