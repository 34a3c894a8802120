-- Uses: stratospheric_flags
WITH gaps AS (
    SELECT *, epoch(ts) - epoch(lag(ts) OVER (PARTITION BY flight_id ORDER BY ts)) AS gap
    FROM stratospheric_flags
    WHERE is_stratospheric AND alt_gin > 6000
), episodes AS (
    SELECT *, count(*) FILTER (gap > 30) OVER (PARTITION BY flight_id ORDER BY ts) AS episode
    FROM gaps
)
SELECT flight_id, min(ts) AS start_ts, max(ts) AS end_ts, count(*) AS n_buckets,
    count(*) FILTER (is_confirmed) AS n_confirmed, max(o3_teco) AS max_o3, min(rh_liq) AS min_rh,
    avg(alt_gin) AS mean_alt, avg(ch4_drymole) AS mean_ch4
FROM episodes
GROUP BY flight_id, episode
