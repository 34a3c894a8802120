-- Uses: nox_grid_map
WITH RECURSIVE hot AS (
    SELECT *, [lat_cell, lon_cell] AS cell FROM nox_grid_map WHERE median_nox > 200
), reached AS (
    SELECT alt_band, cell, cell AS origin FROM hot
    UNION
    SELECT alt_band, hot.cell, origin
    FROM reached JOIN hot USING (alt_band)
    WHERE abs(lat_cell - reached.cell[1]) <= 1 AND abs(lon_cell - reached.cell[2]) <= 1
        AND origin < hot.cell
)
SELECT lat_cell, lon_cell, alt_band, root[1] AS root_lat_cell, root[2] AS root_lon_cell,
    count(*) OVER whole AS cluster_cells, sum(n_buckets) OVER whole::BIGINT AS cluster_buckets,
    max(median_nox) OVER whole AS cluster_peak
FROM hot
JOIN (SELECT alt_band, cell, min(origin) AS root FROM reached GROUP BY ALL) USING (alt_band, cell)
WINDOW whole AS (PARTITION BY alt_band, root)
