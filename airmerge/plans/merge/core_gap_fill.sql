-- Uses: core_resample
WITH clock AS (
    SELECT flight_id, unnest(generate_series(min(ts), max(ts), INTERVAL 10 SECOND)) AS ts
    FROM core_resample
    GROUP BY flight_id
), steps AS (
    SELECT flight_id, ts,
        unnest(['lat_gin', 'lon_gin', 'alt_gin', 'o3_teco']) AS name,
        unnest([lat_gin, lon_gin, alt_gin, o3_teco]) AS measured
    FROM clock LEFT JOIN core_resample USING (flight_id, ts)
), around AS (
    SELECT *,
        last_value(known IGNORE NULLS) OVER (PARTITION BY flight_id, name ORDER BY ts) AS a,
        last_value(known IGNORE NULLS) OVER (PARTITION BY flight_id, name ORDER BY ts DESC) AS b
    FROM (SELECT *, if(measured IS NULL, NULL, {t: epoch(ts), v: measured}) AS known FROM steps)
)
SELECT flight_id, ts, name,
    coalesce(
        measured, if(b.t - a.t <= 60, a.v + (b.v - a.v) * (epoch(ts) - a.t) / (b.t - a.t), NULL)
    ) AS value,
    CASE WHEN measured IS NOT NULL THEN 'measured' WHEN b.t - a.t <= 60 THEN 'filled'
        ELSE 'missing' END AS status
FROM around
