-- Uses: flown_flights
WITH fills AS (
    SELECT sample_id, lower(trim(flight, ' ')) AS typed_flight,
        start_sample_date_time AS a, stop_sample_date_time AS b
    FROM lab_samples
)
SELECT sample_id, typed_flight, count(flight_id) AS n_flights,
    CASE WHEN (a <= b) IS NOT TRUE THEN 'bad_times' WHEN n_flights = 0 THEN 'on_ground'
        WHEN bool_or(flight_id = typed_flight) THEN 'ok' ELSE 'wrong_label' END AS status,
    if(status = 'ok', typed_flight, first(
        flight_id
        ORDER BY epoch_us(least(b, end_ts)) - epoch_us(greatest(a, start_ts)) DESC, flight_id
    )) AS likely_flight
FROM fills LEFT JOIN flown_flights ON a <= b AND a <= end_ts AND b >= start_ts
GROUP BY sample_id, typed_flight, a, b
