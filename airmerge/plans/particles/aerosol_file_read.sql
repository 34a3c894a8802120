-- Uses: export_headers
WITH clocks AS (
    SELECT path, min(place) AS secs
    FROM export_headers
    WHERE instrument = 'AMS' AND name LIKE '%secs%'
    GROUP BY path
), layouts AS (
    SELECT path, parts[2] AS label,
        min(place) FILTER (parts[1] = 'chl') AS chl, min(place) FILTER (parts[1] = 'nh4') AS nh4,
        min(place) FILTER (parts[1] = 'no3') AS no3, min(place) FILTER (parts[1] = 'org') AS org,
        min(place) FILTER (parts[1] = 'so4') AS so4
    FROM (SELECT *, string_split(name, '_') AS parts FROM export_headers)
    WHERE len(parts) = 2 AND name NOT LIKE '%secs%'
    GROUP BY 1, 2
)
SELECT path, line_no, layouts.label, numbers[secs] AS seconds, numbers[chl] AS chl,
    numbers[nh4] AS nh4, numbers[no3] AS no3, numbers[org] AS org, numbers[so4] AS so4
FROM export_lines JOIN clocks USING (path) JOIN layouts USING (path)
WHERE line_no > 1 AND line <> ''
