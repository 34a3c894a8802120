-- Uses: campaign_merge, good_lab_values
WITH means AS (
    SELECT sample_id,
        avg(COLUMNS('_gin$|^ps_|^tat_|^o3_|_mr$|_drymole$|^(chl|nh4|no3|org|so4)$|_bc'))
    FROM lab_samples
    JOIN campaign_merge ON ts BETWEEN start_sample_date_time AND stop_sample_date_time
    GROUP BY sample_id
)
SELECT * EXCLUDE (any_good) FROM good_lab_values LEFT JOIN means USING (sample_id) WHERE any_good
