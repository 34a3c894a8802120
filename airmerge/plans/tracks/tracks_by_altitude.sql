-- Uses: report_base
WITH changes AS (
    SELECT *, row_number() OVER along = 1 OR alt_bin IS DISTINCT FROM lag(alt_bin) OVER along fresh
    FROM report_base
    WINDOW along AS (PARTITION BY flight_id ORDER BY ts)
), runs AS (
    SELECT *, count(*) FILTER (fresh) OVER (PARTITION BY flight_id ORDER BY ts) AS run_id
    FROM changes
)
SELECT flight_id, run_id, alt_bin, min(ts) AS start_ts, max(ts) AS end_ts, count(*) AS n_buckets,
    coalesce(list(lon_gin ORDER BY ts) FILTER (lon_gin + lat_gin IS NOT NULL), []) AS lons,
    coalesce(list(lat_gin ORDER BY ts) FILTER (lon_gin + lat_gin IS NOT NULL), []) AS lats
FROM runs
GROUP BY ALL
