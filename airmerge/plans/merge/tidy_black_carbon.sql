-- Uses: placed_particle_lines
SELECT flight_id, time_bucket(INTERVAL 10 SECOND, ts) AS ts,
    avg(mass_bc_ugm3) AS mass_bc_ugm3, avg(n_bc) AS n_bc
FROM placed_particle_lines
WHERE instrument = 'SP2' AND flight_id IS NOT NULL
GROUP BY 1, 2
