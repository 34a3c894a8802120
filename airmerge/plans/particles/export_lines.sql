-- Every line of every export, with its fields read as numbers.
-- Uses: particle_file_catalog
SELECT *,
    [
        CASE WHEN regexp_full_match(trim(field, ' '), '[-+]?(\d+\.?\d*|\.\d+)([eE][-+]?\d+)?')
            AND isfinite(try_cast(field AS DOUBLE)) THEN try_cast(field AS DOUBLE) END
        FOR field IN string_split(line, ',')
    ] AS numbers
FROM (
    SELECT path, instrument, label, unnest(lines) AS line, generate_subscripts(lines, 1) AS line_no
    FROM particle_file_catalog
    JOIN (SELECT path, regexp_split_to_array(content, '\r?\n') AS lines FROM particle_files)
        USING (path)
)
