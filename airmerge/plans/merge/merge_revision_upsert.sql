-- Uses: campaign_merge
WITH first_files AS (
    SELECT file_id
    FROM archive_files
    QUALIFY row_number() OVER (PARTITION BY flight_id, file_type ORDER BY landed_at, file_id) = 1
), first_flights AS (
    SELECT flight_id, min(ts) AS start_ts, max(ts) AS end_ts
    FROM wheel_states JOIN first_files USING (file_id)
    WHERE airborne
    GROUP BY flight_id
), first_load AS (
    SELECT DISTINCT flight_id, time_bucket(INTERVAL 10 SECOND, ts) AS ts, true AS loaded
    FROM core_readings JOIN first_files USING (file_id) JOIN first_flights USING (flight_id)
    WHERE ts BETWEEN start_ts AND end_ts AND rate_group = 'sps32' AND name IN (
        'LAT_GIN', 'LON_GIN', 'ALT_GIN', 'PS_RVSM', 'PS_RVSM_FLAG', 'TAT_ND_R', 'TAT_ND_R_FLAG'
    )
)
SELECT flight_id, ts, coalesce(loaded, false) AS in_first_load, m.* EXCLUDE (flight_id, ts)
FROM campaign_merge m LEFT JOIN first_load USING (flight_id, ts)
