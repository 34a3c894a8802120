-- Uses: scan_curves
WITH centres AS (
    SELECT path, log10(unnest(arg_min(diameters, scan))) AS centre
    FROM size_scan_read
    WHERE usable
    GROUP BY path
), grids AS (
    SELECT path, row_number() OVER rising::INT AS bin_no,
        coalesce((lag(centre) OVER rising + centre) / 2, 0) AS diameter_start,
        coalesce((centre + lead(centre) OVER rising) / 2, 2 * centre) AS diameter_end
    FROM centres
    WINDOW rising AS (PARTITION BY path ORDER BY centre)
), cuts AS (
    SELECT *, least(greatest(diameter_start, x0), x1) AS a, least(greatest(diameter_end, x0), x1) b
    FROM scan_curves JOIN grids USING (path)
)
SELECT path, scan, bin_no, seconds, diameter_start, diameter_end,
    diameter_end - diameter_start AS width,
    sum((b - a) * (y0 + (y1 - y0) * ((a + b) / 2 - x0) / (x1 - x0))) / nullif(width, 0) AS n_out
FROM cuts
GROUP BY 1, 2, 3, 4, 5, 6
