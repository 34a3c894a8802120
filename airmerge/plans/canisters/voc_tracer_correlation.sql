-- Uses: canister_variables
WITH pairs AS (
    SELECT a.name AS species, b.name AS tracer, a.value AS y, b.value AS x
    FROM canister_variables a JOIN canister_variables b USING (sample_id)
    WHERE a.value + b.value IS NOT NULL
), wanted AS (
    SELECT species, unnest(['o3_teco', 'co2_drymole', 'ch4_drymole', 'org', 'mass_bc_ugm3']) tracer
    FROM unnest([
        'ethane', 'propane', 'iso_butane', 'n_butane', 'acetylene', 'cis_2_butene', 'benzene',
        'toluene'
    ]) compounds(species)
)
SELECT species, tracer, count(x) AS n_pairs,
    if(count(DISTINCT x) > 1 AND count(DISTINCT y) > 1, corr(y, x), NULL) AS correlation,
    if(count(DISTINCT x) > 1, regr_slope(y, x), NULL) AS slope,
    if(count(DISTINCT x) > 1, regr_intercept(y, x), NULL) AS intercept
FROM wanted LEFT JOIN pairs USING (species, tracer)
GROUP BY ALL
