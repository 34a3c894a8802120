-- Uses: nox_ticks
SELECT flight_id, time_bucket(INTERVAL 10 SECOND, ts) AS ts, species, count(*) AS n_ticks,
    if(bool_or(mr IS NULL OR w IS NULL), NULL, sum(w * mr) / sum(w)) AS mrw,
    if(bool_or(u = 0), 0, sqrt(1 / sum(w))) AS u_mrw
FROM (SELECT *, 1 / nullif(u * u, 0) AS w FROM nox_ticks)
GROUP BY 1, 2, 3
