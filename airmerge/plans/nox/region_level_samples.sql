-- Uses: nox_detection_series, region_assignment
SELECT flight_id, ts, species, region, b.alt_gin, alt_band, mr,
    (epoch(ts) - epoch(min(ts) OVER (PARTITION BY flight_id)))::BIGINT AS elapsed_s
FROM report_base b
JOIN nox_detection_series USING (flight_id, ts)
JOIN region_assignment USING (flight_id, ts)
WHERE NOT below_lod AND region IS NOT NULL AND is_level AND b.alt_gin > 8000
