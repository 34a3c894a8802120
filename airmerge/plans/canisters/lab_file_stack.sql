SELECT * REPLACE (
    nullif(lab_file, '') AS lab_file, nullif(comments, '') AS comments,
    nullif(flight, '') AS flight, nullif(swas_case, '') AS swas_case
)
FROM (
    SELECT sample_id, lab_file, COLUMNS('_date_time$'), comments, flight, swas_case, swas_bottle,
        CASE WHEN isfinite(COLUMNS('_ppb_v$|_flag$')) THEN COLUMNS('_ppb_v$|_flag$') END
    FROM lab_samples
)
