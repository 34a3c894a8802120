-- Uses: region_level_samples, report_base, smoke_plumes
WITH samples AS (
    SELECT region, species, flight_id, mr, s.alt_gin >= 10000 AS is_high,
        coalesce(o3_teco > 300 AND rh_liq < 20, false) OR EXISTS (
            FROM smoke_plumes p WHERE p.flight_id = s.flight_id AND s.ts BETWEEN start_ts AND end_ts
        ) AS screened
    FROM region_level_samples s JOIN report_base USING (flight_id, ts)
), left_out AS (
    SELECT region, species, avg(mr) FILTER (is_high) - avg(mr) FILTER (NOT is_high) AS replicate
    FROM (SELECT DISTINCT region, species, flight_id AS omitted FROM samples WHERE NOT screened)
    JOIN samples USING (region, species)
    WHERE NOT screened AND flight_id != omitted
    GROUP BY region, species, omitted
), errors AS (
    SELECT region, species, sqrt((count(*) - 1) * var_pop(replicate)) AS error
    FROM left_out
    GROUP BY ALL
)
SELECT region, species, count(*) FILTER (screened) AS n_screened,
    count(*) FILTER (NOT screened AND NOT is_high) AS n_low,
    count(*) FILTER (NOT screened AND is_high) AS n_high,
    count(DISTINCT flight_id) FILTER (NOT screened) AS n_flights,
    avg(mr) FILTER (NOT screened AND NOT is_high) AS mean_low,
    avg(mr) FILTER (NOT screened AND is_high) AS mean_high,
    mean_high - mean_low AS difference,
    if(count(DISTINCT flight_id) FILTER (NOT screened AND NOT is_high) >= 2
        AND count(DISTINCT flight_id) FILTER (NOT screened AND is_high) >= 2,
        any_value(error), NULL) AS standard_error
FROM samples LEFT JOIN errors USING (region, species)
GROUP BY region, species
