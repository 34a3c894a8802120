-- The position of each cleaned name in each export's header.
-- Uses: export_lines
SELECT path, instrument,
    trim(regexp_replace(
        lower(if(instrument = 'AMS', regexp_replace(raw, '_export', ''), raw)),
        '[^a-z0-9]+', '_', 'g'
    ), '_') AS name,
    min(place) AS place
FROM (
    SELECT path, instrument, unnest(string_split(line, ',')) AS raw,
        generate_subscripts(string_split(line, ','), 1) AS place
    FROM export_lines
    WHERE line_no = 1
)
GROUP BY 1, 2, 3
