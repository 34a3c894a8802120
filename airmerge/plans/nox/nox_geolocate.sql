-- Uses: nox_ticks, position_fixes
SELECT flight_id, ts, species, mr, a.lat + (b.lat - a.lat) * part AS lat,
    a.lon + (b.lon - a.lon) * part AS lon, a.alt + (b.alt - a.alt) * part AS alt
FROM (
    SELECT t.*, a, b, epoch_us(b.ts) - epoch_us(a.ts) AS gap,
        CASE WHEN gap = 0 THEN 0 WHEN gap <= 1e7 THEN (epoch_us(t.ts) - epoch_us(a.ts)) / gap END
            AS part
    FROM nox_ticks t
    ASOF LEFT JOIN position_fixes a ON t.flight_id = a.flight_id AND t.ts >= a.ts
    ASOF LEFT JOIN position_fixes b ON t.flight_id = b.flight_id AND t.ts <= b.ts
)
