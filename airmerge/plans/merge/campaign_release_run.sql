-- Uses: campaign_merge, canister_merge
WITH first_files AS MATERIALIZED (
    FROM archive_files
    QUALIFY row_number() OVER (PARTITION BY flight_id, file_type ORDER BY landed_at, file_id) = 1
), first_merge AS MATERIALIZED (
    WITH archive_files AS (FROM first_files) FROM ({{campaign_merge}})
), first_canisters AS MATERIALIZED (
    WITH archive_files AS (FROM first_files) FROM ({{canister_merge}})
), released AS (
    SELECT 'campaign_merge' AS product, release, flight_id, epoch_us(ts) AS key,
        [*COLUMNS(* EXCLUDE (release, flight_id, ts))] AS numbers
    FROM (SELECT 1 AS release, * FROM first_merge UNION ALL SELECT 2, * FROM campaign_merge)
    UNION ALL
    SELECT 'canister_merge', release, flight_id, sample_id,
        [*COLUMNS('_gin$|^ps_|^tat_|^o3_|_mr$|_drymole$|^(chl|nh4|no3|org|so4)$|_bc')]
    FROM (SELECT 1 AS release, * FROM first_canisters UNION ALL SELECT 2, * FROM canister_merge)
), matched AS (
    SELECT product, flight_id, key, any_value(numbers) FILTER (release = 1) AS earlier,
        any_value(numbers) FILTER (release = 2) AS later
    FROM released
    GROUP BY ALL
)
SELECT product, flight_id, count(later) AS n_rows, count(*) - count(earlier) AS n_added,
    count(*) - count(later) AS n_removed,
    count(*) FILTER (earlier IS NOT NULL AND later IS NOT NULL AND list_bool_or([
        (p[1] IS NULL) != (p[2] IS NULL)
            OR abs(p[1] - p[2]) > 1e-9 * greatest(1, abs(p[1]), abs(p[2]))
        FOR p IN list_zip(earlier, later)
    ])) AS n_changed,
    n_added + n_removed + n_changed > 0 AS republished
FROM matched
GROUP BY product, flight_id
