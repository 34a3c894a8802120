-- Uses: report_base, nox_buckets
SELECT flight_id, ts, species, mr, u, lod, mr - u AS mr_low, mr + u AS mr_high, below_lod,
    asinh(mr / 2) / ln(10) AS mr_pseudo_log
FROM (SELECT flight_id, ts, unnest(['no', 'no2']) AS species FROM report_base)
LEFT JOIN nox_buckets USING (flight_id, ts, species)
