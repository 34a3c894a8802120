-- Uses: nox_ticks
SELECT flight_id, species, (200 * k // (last_k + 1))::INT AS slot, count(*) AS n_ticks,
    min(ts) AS first_ts, max(ts) AS last_ts,
    first(mr ORDER BY ts) AS first_mr, last(mr ORDER BY ts) AS last_mr,
    min(mr) AS min_mr, max(mr) AS max_mr, first(ts ORDER BY mr DESC, ts) AS max_ts
FROM (
    SELECT *, (epoch_ms(ts) - min(epoch_ms(ts)) OVER series) // 100 AS k,
        (max(epoch_ms(ts)) OVER series - min(epoch_ms(ts)) OVER series) // 100 AS last_k
    FROM nox_ticks
    WHERE mr IS NOT NULL
    WINDOW series AS (PARTITION BY flight_id, species)
)
GROUP BY 1, 2, 3
