-- Uses: scan_curves
SELECT path, scan, diameter_nm, seconds,
    y0 + (y1 - y0) * (log10(diameter_nm) - x0) / (x1 - x0) AS n_at
FROM scan_curves
JOIN unnest([10, 20, 50, 100, 200, 500, 1000]) sizes(diameter_nm)
    ON log10(diameter_nm) >= x0 AND log10(diameter_nm) < x1
