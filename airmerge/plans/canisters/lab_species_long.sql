WITH cells AS (
    SELECT sample_id, flight, cell,
        regexp_extract(name, '^(.*?)(_uncertainty_ppb_v|_ppb_v|_flag)$', ['species', 'ending']) part
    FROM (SELECT sample_id, flight, COLUMNS('_ppb_v$|_flag$')::DOUBLE FROM lab_samples)
    UNPIVOT INCLUDE NULLS (cell FOR name IN (COLUMNS('_ppb_v$|_flag$')))
)
SELECT sample_id, part.species AS species, lower(flight) AS flight_id,
    max(cell) FILTER (part.ending = '_ppb_v' AND isfinite(cell)) AS value,
    max(cell) FILTER (part.ending = '_uncertainty_ppb_v' AND isfinite(cell)) AS uncertainty,
    max(cell) FILTER (part.ending = '_flag')::INT AS flag,
    coalesce(flag = 0, false) AS is_good
FROM cells
GROUP BY 1, 2, 3
