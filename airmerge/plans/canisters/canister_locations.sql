-- Uses: canister_merge, region_edges
WITH points AS (
    SELECT sample_id,
        array_value(
            cos(radians(lat_gin)) * cos(radians(lon_gin)),
            cos(radians(lat_gin)) * sin(radians(lon_gin)), sin(radians(lat_gin))
        ) AS p
    FROM canister_merge
    WHERE lat_gin + lon_gin IS NOT NULL
), inside AS (
    SELECT sample_id, region
    FROM points JOIN region_edges ON array_dot_product(p, a) > 0
    GROUP BY ALL
    HAVING count(*) = min(n_edges) AND abs(sum(atan2(
        array_dot_product(p, normal),
        array_dot_product(array_cross_product(p, a), array_cross_product(p, b))
    ))) > 4 OR bool_or(
        abs(array_dot_product(p, normal)) <= 1e-12 * chord
        AND greatest(array_distance(p, a), array_distance(p, b)) <= chord + 1e-12
    )
), placed AS (
    SELECT * REPLACE (coalesce(region, 'other') AS region)
    FROM canister_merge LEFT JOIN inside USING (sample_id)
)
SELECT sample_id, region, flight_id,
    row_number() OVER (
        PARTITION BY flight_id, region
        ORDER BY start_sample_date_time NULLS LAST, swas_case NULLS LAST, swas_bottle NULLS LAST,
            sample_id
    ) AS bottle_index,
    swas_case, swas_bottle, lon_gin, lat_gin,
    'Region: ' || region || '<br>Bottle Index: ' || bottle_index
        || '<br>SWAS Case: ' || coalesce(swas_case, 'NA')
        || '<br>SWAS Bottle: ' || coalesce(swas_bottle::VARCHAR, 'NA') AS label
FROM placed
