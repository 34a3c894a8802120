-- Uses: nox_ticks, report_base
WITH levels AS (
    SELECT species, alt_band, if(mr - u >= lod, mr, lod + u) AS level, count(*) AS n,
        count(*) FILTER (mr - u >= lod) AS d
    FROM nox_ticks t
    JOIN report_base b ON b.flight_id = t.flight_id AND b.ts = time_bucket(INTERVAL 10 SECOND, t.ts)
    WHERE mr + u + lod + alt_band IS NOT NULL
    GROUP BY ALL
), factors AS (
    SELECT *, 1 - d / sum(n) OVER (PARTITION BY species, alt_band ORDER BY level) AS factor
    FROM levels
), shares AS (
    SELECT *, round(coalesce(product(factor) OVER (
        PARTITION BY species, alt_band ORDER BY level DESC
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 1), 9) AS share
    FROM factors
)
SELECT species, alt_band, sum(n)::BIGINT AS n_ticks, sum(d)::BIGINT AS n_detected,
    sum(d * level) / nullif(sum(d), 0) AS detected_mean, product(factor) AS unresolved,
    if(round(unresolved, 9) < 0.25, min(level) FILTER (d > 0 AND share >= 0.25), NULL) AS p25,
    if(round(unresolved, 9) < 0.5, min(level) FILTER (d > 0 AND share >= 0.5), NULL) AS p50,
    if(round(unresolved, 9) < 0.75, min(level) FILTER (d > 0 AND share >= 0.75), NULL) AS p75,
    if(round(unresolved, 9) < 0.95, min(level) FILTER (d > 0 AND share >= 0.95), NULL) AS p95
FROM shares
GROUP BY species, alt_band
