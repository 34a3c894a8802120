-- Uses: export_lines
WITH trimmed AS (
    FROM export_lines
    WHERE instrument = 'SMPS'
    QUALIFY line_no <= max(line_no) FILTER (line <> '') OVER (PARTITION BY path)
), blocks AS (
    SELECT *, count(*) FILTER (line = '') OVER (PARTITION BY path ORDER BY line_no) AS block
    FROM trimmed
    QUALIFY count(*) FILTER (line = '') OVER (PARTITION BY path) = 2
), numbered AS (
    SELECT *, row_number() OVER (PARTITION BY path, block ORDER BY line_no)::INT - 1 AS scan
    FROM blocks
    WHERE line <> ''
), scans AS (
    SELECT path, scan, c.numbers[1] AS t, c.numbers[2] AS tn,
        a.numbers AS diameters, b.numbers AS counts
    FROM (FROM numbered WHERE block = 0) a
    JOIN (FROM numbered WHERE block = 1) b USING (path, scan)
    JOIN (FROM numbered WHERE block = 2) c USING (path, scan)
    WHERE scan > 0
)
SELECT *, list_count(counts) = len(counts) AS complete,
    complete AND len(diameters) = len(counts) AND len(counts) >= 3
        AND list_unique(diameters) = len(diameters) AND list_min(diameters) > 0
        AND list_sort(diameters) = diameters AS usable
FROM scans
