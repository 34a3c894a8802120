-- Uses: canister_locations, canister_variables
SELECT sample_id, region, name AS species, l.flight_id, bottle_index, value,
    coalesce(sum(value) OVER (
        PARTITION BY sample_id, region ORDER BY name
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ), 0) AS stack_low,
    stack_low + value AS stack_high,
    sum(value) OVER (PARTITION BY sample_id, region) AS total
FROM canister_locations l JOIN canister_variables USING (sample_id)
WHERE kind = 'voc' AND value IS NOT NULL
