-- Each region's edges as unit vectors `a` and `b`. Seen from a point inside, their angles add up
-- to a full turn.
SELECT *, array_cross_product(a, b) AS normal, array_distance(a, b) AS chord,
    count(*) OVER (PARTITION BY region) AS n_edges
FROM (
    SELECT region, a, lead(a) OVER (PARTITION BY region ORDER BY seq) AS b
    FROM (
        SELECT *, array_value(
            cos(radians(lat)) * cos(radians(lon)), cos(radians(lat)) * sin(radians(lon)),
            sin(radians(lat))
        ) AS a
        FROM region_vertices
    )
    QUALIFY b IS NOT NULL
)
