-- Uses: placed_particle_lines
SELECT flight_id, time_bucket(INTERVAL 10 SECOND, ts) AS ts,
    avg(chl) AS chl, avg(nh4) AS nh4, avg(no3) AS no3, avg(org) AS org, avg(so4) AS so4
FROM placed_particle_lines
WHERE instrument = 'AMS' AND flight_id IS NOT NULL
GROUP BY 1, 2
