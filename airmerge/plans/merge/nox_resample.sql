-- Uses: nox_buckets
SELECT flight_id, ts, a.mr AS no_mr, b.mr AS no2_mr, a.u AS no_u, b.u AS no2_u,
    a.lod AS no_lod, b.lod AS no2_lod
FROM (FROM nox_buckets WHERE species = 'no') a
FULL JOIN (FROM nox_buckets WHERE species = 'no2') b USING (flight_id, ts)
