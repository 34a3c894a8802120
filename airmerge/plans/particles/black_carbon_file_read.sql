-- Uses: export_headers
WITH layouts AS (
    SELECT path, min(place) FILTER (name = 'secs_bc') AS secs,
        min(place) FILTER (name = 'mass_bc_ugm3') AS mass, min(place) FILTER (name = 'n_bc') AS n
    FROM export_headers
    WHERE instrument = 'SP2'
    GROUP BY path
)
SELECT path, line_no, label, numbers[secs] AS seconds, numbers[mass] AS mass_bc_ugm3,
    numbers[n] AS n_bc
FROM export_lines JOIN layouts USING (path)
WHERE secs IS NOT NULL AND line_no > 1 AND line <> ''
