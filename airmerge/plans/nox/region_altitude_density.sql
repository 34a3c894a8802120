-- Uses: region_level_samples
WITH logs AS (
    SELECT species, region, alt_band, log10(mr) AS v FROM region_level_samples WHERE mr > 0
), spreads AS (
    SELECT species, region, alt_band, count(*) AS n_samples,
        if(min(v) = max(v), 0, stddev_samp(v)) AS sd,
        (quantile_cont(v, 0.75) - quantile_cont(v, 0.25)) / 1.34 AS robust,
        0.9 * coalesce(nullif(least(sd, robust), 0), nullif(sd, 0), nullif(abs(min(v)), 0), 1)
            * n_samples ^ -0.2 AS bandwidth
    FROM logs
    GROUP BY 1, 2, 3
    HAVING n_samples >= 2
), grid AS (
    SELECT unnest(range(1, 513))::INT AS grid_no, min(v) AS low, max(v) AS high FROM logs
)
SELECT * REPLACE (if(density < 1e-12, 0, density) AS density)
FROM (
    SELECT species, region, alt_band, grid_no, n_samples, bandwidth, x,
        avg(exp(-(((x - v) / bandwidth) ^ 2) / 2) / bandwidth / sqrt(2 * pi())) AS density
    FROM logs JOIN spreads USING (species, region, alt_band),
        (SELECT grid_no, low + (high - low) * (grid_no - 1) / 511 AS x FROM grid)
    GROUP BY ALL
)
