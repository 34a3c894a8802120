-- Uses: file_revisions
SELECT file_id, path, flight_id, file_type, revision,
    count(*) FILTER (age > 1) OVER (PARTITION BY flight_id, file_type) AS n_superseded
FROM file_revisions
QUALIFY age = 1
