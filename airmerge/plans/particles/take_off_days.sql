-- Uses: flown_flights
SELECT flight_id AS label, start_ts - to_microseconds(epoch_us(start_ts) % 86400000000) AS midnight
FROM flown_flights
