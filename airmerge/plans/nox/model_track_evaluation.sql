-- Uses: report_base, nox_resample, nox_grid_map
WITH weighted AS (
    SELECT flight_id, ts, no_mr + no2_mr AS observed, median_nox,
        greatest(0, 1 - abs(lat_gin * 16 - lat_cell - 0.5))
        * greatest(0, 1 - abs(lon_gin * 16 - lon_cell - 0.5))
        * greatest(0, 1 - abs(alt_gin - node.alt_band) / 1000) AS weight
    FROM report_base
    JOIN nox_resample USING (flight_id, ts)
    JOIN nox_grid_map node ON lat_cell BETWEEN lat_gin * 16 - 2 AND lat_gin * 16 + 1
    WHERE lat_gin + lon_gin + alt_gin + no_mr + no2_mr IS NOT NULL
), samples AS (
    SELECT flight_id, ts, observed, sum(weight * median_nox) / sum(weight) AS modelled
    FROM weighted
    GROUP BY ALL
)
SELECT flight_id, count(*) AS n_samples, avg(observed) AS mean_observed,
    avg(modelled) AS mean_modelled,
    if(avg((modelled - observed) ** 2) < 1e-12, 0, sqrt(avg((modelled - observed) ** 2))) AS rmse,
    if(max(observed) - min(observed) >= 1e-6 AND max(modelled) - min(modelled) >= 1e-6,
        corr(observed, modelled), NULL) AS correlation
FROM samples
GROUP BY flight_id
