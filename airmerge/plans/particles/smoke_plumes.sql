-- Uses: plume_buckets, tidy_aerosol
SELECT flight_id, min(ts) AS start_ts, max(ts) AS end_ts, count(*) AS n_buckets,
    max(mass_bc_ugm3) AS peak_mass, 10 * sum(excess) AS excess_sum, avg(org) AS mean_org
FROM plume_buckets LEFT JOIN tidy_aerosol USING (flight_id, ts)
GROUP BY flight_id, chain
HAVING count(*) >= 2
