-- Uses: nox_ticks
SELECT flight_id, ts, species, mr, count(*) OVER near AS n_near,
    median(mr) OVER near AS local_median, mad(mr) OVER near AS local_mad
FROM nox_ticks
WHERE mr IS NOT NULL
WINDOW near AS (
    PARTITION BY flight_id, species ORDER BY epoch_ms(ts)
    RANGE BETWEEN 10000 PRECEDING AND 10000 FOLLOWING
)
QUALIFY n_near >= 5 AND abs(mr - local_median) > 10 * local_mad
