-- Every archive file with its revision, and its age among those of its flight and type.
SELECT *, dense_rank() OVER (PARTITION BY flight_id, file_type ORDER BY revision DESC) AS age
FROM (
    SELECT *,
        coalesce(try_cast(regexp_extract(split_part(path, '/', -1), '_r(\d+)', 1) AS INT), 0)
            AS revision
    FROM archive_files
)
