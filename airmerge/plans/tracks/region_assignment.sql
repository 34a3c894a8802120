-- Uses: report_base, region_edges
WITH points AS (
    SELECT flight_id, ts,
        array_value(
            cos(radians(lat_gin)) * cos(radians(lon_gin)),
            cos(radians(lat_gin)) * sin(radians(lon_gin)), sin(radians(lat_gin))
        ) AS p
    FROM report_base
    WHERE lat_gin + lon_gin IS NOT NULL
), inside AS (
    SELECT flight_id, ts, region
    FROM points JOIN region_edges ON array_dot_product(p, a) > 0
    GROUP BY ALL
    HAVING count(*) = min(n_edges) AND abs(sum(atan2(
        array_dot_product(p, normal),
        array_dot_product(array_cross_product(p, a), array_cross_product(p, b))
    ))) > 4 OR bool_or(
        abs(array_dot_product(p, normal)) <= 1e-12 * chord
        AND greatest(array_distance(p, a), array_distance(p, b)) <= chord + 1e-12
    )
)
SELECT flight_id, ts, region, lon_gin, lat_gin, alt_gin
FROM report_base LEFT JOIN inside USING (flight_id, ts)
