-- Uses: scan_bins
SELECT path, scan, sum(number) AS total_number,
    sum(number * pi() * d ^ 2 / 1e6) AS surface,
    sum(number * pi() * d ^ 3 / 6e9) AS volume,
    if(total_number > 0, exp(sum(number * ln(d)) / total_number), NULL) AS mean_diameter,
    first(d ORDER BY n DESC, d) AS peak_diameter,
    total_number / nullif(tn, 0) AS total_ratio
FROM (SELECT *, n * (high - low) AS number, 10 ^ ((low + high) / 2) AS d FROM scan_bins)
GROUP BY path, scan, tn
