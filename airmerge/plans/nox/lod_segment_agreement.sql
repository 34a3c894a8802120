-- Uses: level_legs, nox_ticks, nox_detection_series
WITH pairs AS (
    SELECT b.flight_id, b.ts, b.species, t.mr_raw - t.u >= t.lod AS as_tick,
        b.mr - b.u >= b.lod AS as_bucket
    FROM nox_ticks t
    JOIN nox_detection_series b ON b.flight_id = t.flight_id AND b.species = t.species
        AND b.ts = time_bucket(INTERVAL 10 SECOND, t.ts)
)
SELECT leg.flight_id, leg_no, leg.species, count(p.ts) AS n_ticks,
    count(*) FILTER (as_tick AND as_bucket) AS n_both,
    count(*) FILTER (NOT as_tick AND as_bucket) AS n_recovered,
    count(*) FILTER (as_tick AND NOT as_bucket) AS n_lost,
    count(*) FILTER (NOT as_tick AND NOT as_bucket) AS n_neither,
    n_recovered / nullif(n_recovered + n_neither, 0) AS recovered_share
FROM (SELECT *, unnest(['no', 'no2']) AS species FROM level_legs) leg
LEFT JOIN pairs p
    ON p.flight_id = leg.flight_id AND p.species = leg.species AND p.ts BETWEEN start_ts AND end_ts
GROUP BY leg.flight_id, leg_no, leg.species
