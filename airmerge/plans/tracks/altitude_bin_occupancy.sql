-- Uses: report_base
SELECT alt_bin, row_number() OVER (ORDER BY alt_bin) AS bin_no, count(ts) AS n_buckets,
    count(*) FILTER (is_level) AS n_level, count(DISTINCT flight_id) AS n_flights
FROM (SELECT unnest(generate_series(0, max(alt_bin), 200)) AS alt_bin FROM report_base)
LEFT JOIN report_base USING (alt_bin)
GROUP BY alt_bin
