-- Uses: nox_ticks, shifted_gas_readings
WITH nitrogen AS (
    SELECT flight_id, time_bucket(INTERVAL 1 SECOND, ts) AS ts,
        avg(mr) FILTER (species = 'no') + avg(mr) FILTER (species = 'no2') AS nox
    FROM nox_ticks
    GROUP BY 1, 2
), carbon AS (
    SELECT flight_id, time_bucket(INTERVAL 1 SECOND, ts) AS ts, avg(co2_drymole) AS co2
    FROM shifted_gas_readings
    GROUP BY 1, 2
), excesses AS (
    SELECT flight_id, ts, nox - median(nox) OVER around AS more_nox,
        co2 - median(co2) OVER around AS more_co2
    FROM nitrogen JOIN carbon USING (flight_id, ts)
    WHERE nox IS NOT NULL AND co2 IS NOT NULL
    WINDOW around AS (
        PARTITION BY flight_id ORDER BY epoch(ts) RANGE BETWEEN 60 PRECEDING AND 60 FOLLOWING
    )
), enhanced AS (
    SELECT *, (epoch(ts) - lag(epoch(ts)) OVER (PARTITION BY flight_id ORDER BY ts) > 5) IS TRUE
        AS apart
    FROM excesses
    WHERE round(more_nox, 6) > 200 AND round(more_co2, 6) > 0.5
), chains AS (
    SELECT *, sum(apart::INT) OVER (PARTITION BY flight_id ORDER BY ts) AS chain_no FROM enhanced
)
SELECT flight_id, min(ts) AS start_ts, max(ts) AS end_ts, count(*) AS n_seconds,
    sum(more_nox) AS nox_excess, sum(more_co2) AS co2_excess, nox_excess / co2_excess AS ratio
FROM chains
GROUP BY flight_id, chain_no
HAVING n_seconds >= 2
