WITH first_listing AS (
    FROM archive_files
    QUALIFY row_number() OVER (PARTITION BY flight_id, file_type ORDER BY landed_at, file_id) = 1
), old_files AS (
    WITH archive_files AS (FROM first_listing) FROM ({{flight_manifest}})
), old_means AS (
    WITH archive_files AS (FROM first_listing) FROM ({{particle_channel_means}})
), new_files AS (
    FROM ({{flight_manifest}})
), new_means AS (
    FROM ({{particle_channel_means}})
), flights AS (
    SELECT DISTINCT flight_id, o.start_ts AS old_start, o.end_ts AS old_end,
        n.start_ts AS new_start, n.end_ts AS new_end
    FROM old_files o FULL JOIN new_files n USING (flight_id)
), readings AS (
    SELECT file_id, flight_id, ts, true AS only_airborne FROM core_readings
    UNION ALL SELECT file_id, flight_id, ts, true FROM nox_readings
    UNION ALL SELECT file_id, flight_id, ts, false FROM gas_readings WHERE ts IS NOT NULL
), doubted AS (
    SELECT flight_id, ts, 'file' AS reason
    FROM readings
    WHERE (file_id IN (SELECT file_id FROM old_files)) != (file_id IN (SELECT file_id FROM new_files))
    UNION ALL
    SELECT flight_id, ts, 'interval'
    FROM readings JOIN flights USING (flight_id)
    WHERE only_airborne AND coalesce(ts BETWEEN old_start AND old_end, false)
        != coalesce(ts BETWEEN new_start AND new_end, false)
    UNION ALL
    SELECT flight_id, ts, 'particles'
    FROM old_means o FULL JOIN new_means n USING (flight_id, ts, channel)
    WHERE o.channel IS NULL OR n.channel IS NULL OR (o.mean IS NULL) != (n.mean IS NULL)
        OR abs(o.mean - n.mean) > 1e-9 * greatest(abs(o.mean), abs(n.mean), 1)
)
SELECT DISTINCT flight_id, time_bucket(INTERVAL 1 HOUR, ts) AS hour_ts, reason FROM doubted
