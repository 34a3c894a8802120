-- Uses: core_resample
SELECT sample_id, count(ts) AS n_buckets,
    coalesce(list({
        flight_id: flight_id, offset_s: (epoch_us(ts) - epoch_us(start_sample_date_time)) / 1e6,
        alt_gin: alt_gin, o3_teco: o3_teco
    } ORDER BY ts, flight_id) FILTER (ts IS NOT NULL), []) AS buckets,
    max(o3_teco) - min(o3_teco) AS o3_spread
FROM lab_samples
LEFT JOIN core_resample ON ts BETWEEN start_sample_date_time AND stop_sample_date_time
GROUP BY sample_id
