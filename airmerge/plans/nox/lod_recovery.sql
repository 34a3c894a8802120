-- Uses: nox_ticks
SELECT flight_id, species, period_ms, count(*) AS n_buckets, count(detected) AS n_judged,
    count(*) FILTER (detected) AS n_detected, n_detected / nullif(n_judged, 0) AS detected_share
FROM (
    SELECT flight_id, species, period_ms,
        avg(mr) - if(count(u) = count(*), sqrt(sum(u * u) / count(*)), NULL)
            >= avg(lod) / sqrt(count(*)) AS detected
    FROM (SELECT *, unnest([100, 1000, 10000, 60000]) AS period_ms FROM nox_ticks)
    GROUP BY 1, 2, 3, epoch_ms(ts) // period_ms
)
GROUP BY 1, 2, 3
