-- Uses: file_revisions
SELECT flight_id, file_type,
    flight_id IN (SELECT flight_id FROM flight_list) AS is_listed,
    count(file_id) AS n_files,
    count(*) FILTER (age = 1) AS n_current,
    max(revision) AS revision,
    max(landed_at) AS last_landed_at,
    CASE n_current WHEN 0 THEN 'missing' WHEN 1 THEN 'ok' ELSE 'tied' END AS status
FROM (
    SELECT flight_id, unnest(['flight-sum.txt', 'core.nc', 'gas.na', 'core-nitrates.nc']) file_type
    FROM (SELECT flight_id FROM flight_list UNION SELECT flight_id FROM archive_files)
)
LEFT JOIN file_revisions USING (flight_id, file_type)
GROUP BY flight_id, file_type
