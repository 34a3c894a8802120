-- Uses: canister_merge
SELECT stage, flight_id, count(*) AS n_rows, min(ts) AS first_ts, max(ts) AS last_ts
FROM (
    SELECT 'flight_manifest' AS stage, flight_id, start_ts AS ts FROM flight_manifest
    UNION ALL SELECT 'tidy_aerosol', flight_id, ts FROM tidy_aerosol
    UNION ALL SELECT 'tidy_black_carbon', flight_id, ts FROM tidy_black_carbon
    UNION ALL SELECT 'campaign_merge', flight_id, ts FROM campaign_merge
    UNION ALL SELECT 'canister_merge', flight_id, start_sample_date_time FROM canister_merge
)
GROUP BY ALL
