-- Uses: region_level_samples
WITH means AS (
    SELECT flight_id, region, species, count(*) AS n, avg(mr) AS mr, avg(alt_gin) AS alt,
        floor(epoch(start_ts) / 86400) AS day_no,
        dense_rank() OVER (PARTITION BY day_no ORDER BY start_ts, flight_id) AS turn
    FROM region_level_samples JOIN flown_flights USING (flight_id)
    GROUP BY flight_id, region, species, start_ts
)
SELECT a.flight_id AS first_flight, region, species, b.flight_id AS second_flight,
    a.n AS n_first, b.n AS n_second, a.mr AS first_mr, b.mr AS second_mr,
    a.alt AS first_alt, b.alt AS second_alt,
    if(abs(b.alt - a.alt) < 500, NULL, 1000 * (b.mr - a.mr) / (b.alt - a.alt)) AS mr_per_km
FROM means a JOIN means b USING (day_no, region, species)
WHERE b.turn = a.turn + 1
