-- Uses: placed_particle_lines
SELECT flight_id, time_bucket(INTERVAL 10 SECOND, ts) AS ts, name, count(*) AS n_values,
    avg(value) AS value
FROM placed_particle_lines
UNPIVOT (value FOR name IN (chl, nh4, no3, org, so4, mass_bc_ugm3, n_bc))
WHERE flight_id IS NOT NULL
GROUP BY 1, 2, 3
