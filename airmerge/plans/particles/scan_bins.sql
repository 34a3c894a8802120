-- Each bin of each usable scan, with its log10 bounds.
-- Uses: size_scan_read
SELECT path, scan, t AS seconds, tn, i, counts[i] AS n,
    log10(diameters[i]) AS low, log10(diameters[i + 1]) AS high
FROM (SELECT *, unnest(range(1, len(counts))) AS i FROM size_scan_read WHERE usable)
