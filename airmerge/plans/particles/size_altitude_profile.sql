-- Uses: size_scan_merge, size_common_grid
SELECT round_even(alt_gin / 1000, 0)::BIGINT * 1000 AS alt_band, bin_no, count(*) AS n_buckets,
    count(DISTINCT (path, scan)) AS n_scans, avg(n_out) AS mean_n, median(n_out) AS median_n
FROM size_scan_merge JOIN size_common_grid USING (path, scan)
WHERE alt_gin IS NOT NULL
GROUP BY ALL
