-- Uses: scan_curves
WITH grid AS (
    SELECT row_number() OVER (ORDER BY bound)::INT AS bin_no, log10(bound) AS diameter_start,
        log10(lead(bound) OVER (ORDER BY bound)) AS diameter_end
    FROM unnest([10, 15, 22, 33, 47, 68, 100, 150, 220, 330, 470, 680, 1000]) bounds(bound)
    QUALIFY diameter_end IS NOT NULL
), cuts AS (
    SELECT *, greatest(diameter_start, x0) AS a, least(diameter_end, x1) AS b
    FROM scan_curves JOIN grid ON x0 < diameter_end AND x1 > diameter_start
)
SELECT path, scan, bin_no, seconds, diameter_start, diameter_end,
    sum((b - a) * (y0 + (y1 - y0) * ((a + b) / 2 - x0) / (x1 - x0))) / sum(b - a) AS n_out
FROM cuts
GROUP BY ALL
