-- Uses: nox_ticks
WITH offered AS (
    SELECT *, unnest(['good', 'reduced', 'suspect']) AS admitted,
        unnest([flag = 0, flag IN (0, 1), true]) AS taken
    FROM nox_ticks
), buckets AS (
    SELECT flight_id, species, admitted, count(*) AS n, sum(mr) AS total, count(mr) AS n_values,
        count(u) = n AND avg(mr) - sqrt(sum(u * u) / n) >= avg(lod) / sqrt(n) AS detected
    FROM offered
    WHERE taken
    GROUP BY 1, 2, 3, time_bucket(INTERVAL 10 SECOND, ts)
)
SELECT flight_id, species, admitted, coalesce(sum(n), 0)::BIGINT AS n_ticks,
    sum(total) / sum(n_values) AS mean_mr, count(n) AS n_buckets,
    count(*) FILTER (detected) AS n_detected
FROM (SELECT DISTINCT flight_id, species, admitted FROM offered)
LEFT JOIN buckets USING (flight_id, species, admitted)
GROUP BY ALL
