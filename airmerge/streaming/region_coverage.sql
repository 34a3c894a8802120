-- Uses: position_fixes, region_edges
WITH points AS (
    SELECT *, array_value(
        cos(radians(lat)) * cos(radians(lon)), cos(radians(lat)) * sin(radians(lon)),
        sin(radians(lat))
    ) AS p
    FROM position_fixes
), inside AS (
    SELECT flight_id, ts, alt, region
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
SELECT flight_id, region, count(*) AS n_fixes, min(ts) AS first_ts, max(ts) AS last_ts,
    avg(alt) AS mean_alt
FROM inside
GROUP BY ALL
