-- Uses: flight_manifest
SELECT DISTINCT flight_id, start_ts, end_ts FROM flight_manifest WHERE start_ts IS NOT NULL
