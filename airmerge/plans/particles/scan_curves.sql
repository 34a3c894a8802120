-- The straight pieces of each usable scan's curve, with its two flat ends.
-- Uses: scan_bins
WITH knots AS (SELECT path, scan, seconds, i, (low + high) / 2 AS x, n AS y FROM scan_bins)
SELECT path, scan, seconds, x AS x0, y AS y0,
    coalesce(lead(x) OVER along, 1000) AS x1, coalesce(lead(y) OVER along, y) AS y1
FROM knots
WINDOW along AS (PARTITION BY path, scan ORDER BY i)
UNION ALL
SELECT path, scan, seconds, -1000, y, x, y FROM knots WHERE i = 1
