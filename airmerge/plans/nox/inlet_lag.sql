-- Uses: nox_ticks
WITH nitric AS (
    SELECT flight_id, floor(epoch(ts)) AS s, avg(mr) AS x
    FROM nox_ticks
    WHERE species = 'no' AND mr IS NOT NULL
    GROUP BY ALL
), carbon AS (
    SELECT flight_id, floor(epoch(ts)) AS s, avg(co2_drymole) AS y
    FROM gas_readings
    WHERE isfinite(co2_drymole) AND file_id IN (SELECT file_id FROM current_files)
    GROUP BY ALL
)
SELECT a.flight_id, lag_s, corr(x, y) AS correlation, count(*) AS n_pairs
FROM (SELECT *, unnest(range(-15, 16))::INT AS lag_s FROM nitric) a
JOIN carbon b ON a.flight_id = b.flight_id AND b.s = a.s + lag_s
GROUP BY 1, 2
HAVING n_pairs >= 30 AND min(x) < max(x) AND min(y) < max(y)
QUALIFY row_number() OVER (
    PARTITION BY a.flight_id ORDER BY round(correlation, 9) DESC, abs(lag_s), lag_s
) = 1
