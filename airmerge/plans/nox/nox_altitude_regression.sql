-- Uses: region_level_samples
WITH samples AS (
    SELECT region, species, log10(mr) AS y, (s.alt_gin - 9000) / 1000 AS a, o3_teco / 100 AS b
    FROM region_level_samples s JOIN report_base USING (flight_id, ts)
    WHERE mr > 0 AND o3_teco IS NOT NULL
), fits AS (
    SELECT region, species,
        (corr(y, a) - corr(y, b) * corr(a, b)) / (1 - corr(a, b) ^ 2) * stddev(y) / stddev(a)
            AS alt_slope,
        (corr(y, b) - corr(y, a) * corr(a, b)) / (1 - corr(a, b) ^ 2) * stddev(y) / stddev(b)
            AS o3_slope,
        avg(y) - alt_slope * avg(a) - o3_slope * avg(b) AS intercept
    FROM samples
    GROUP BY 1, 2
    HAVING count(*) >= 10 AND min(a) < max(a) AND min(b) < max(b) AND abs(corr(a, b)) <= 0.999
)
SELECT region, species, count(*) AS n_samples, intercept, alt_slope, o3_slope,
    sqrt(avg((y - intercept - alt_slope * a - o3_slope * b) ^ 2)) AS rmse
FROM samples LEFT JOIN fits USING (region, species)
GROUP BY ALL
