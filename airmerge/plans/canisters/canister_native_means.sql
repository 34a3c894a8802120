-- Uses: nox_ticks
WITH series AS (
    SELECT lower(name) AS name, ts, value
    FROM long_readings JOIN current_files USING (file_id)
    WHERE source = 'core_readings' AND name IN ('ALT_GIN', 'O3_TECO')
    UNION ALL
    SELECT species || '_mr', ts, mr FROM nox_ticks
), wanted AS (
    SELECT *, unnest(['alt_gin', 'o3_teco', 'no_mr', 'no2_mr']) AS name FROM lab_samples
)
SELECT sample_id, w.name, count(value) AS n_values, avg(value) AS mean_value,
    stddev_samp(value) AS sd_value
FROM wanted w
LEFT JOIN series s
    ON w.name = s.name AND ts BETWEEN start_sample_date_time AND stop_sample_date_time
GROUP BY ALL
