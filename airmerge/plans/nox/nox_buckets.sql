-- NO and NO2 at 10 s, a row per species.
-- Uses: nox_ticks
SELECT *, mr - u < lod AS below_lod
FROM (
    SELECT flight_id, time_bucket(INTERVAL 10 SECOND, ts) AS ts, species, count(*) AS n_ticks,
        avg(mr) AS mr,
        if(bool_or(u IS NULL), NULL, sqrt(sum(u * u) / count(*))) AS u,
        avg(lod) / sqrt(count(*)) AS lod
    FROM nox_ticks
    GROUP BY 1, 2, 3
)
