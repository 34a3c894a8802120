-- Uses: file_revisions
SELECT file_id, path, flight_id, file_type, revision FROM file_revisions WHERE age = 1
