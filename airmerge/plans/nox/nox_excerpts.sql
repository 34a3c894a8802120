-- Uses: long_readings, current_files
SELECT label_id, time_bucket(INTERVAL 100 MILLISECOND, ts) AS ts,
    split_part(name, '_', 1) AS species, flight_id,
    avg(value) FILTER (suffix(name, '_mr')) AS mr,
    avg(value) FILTER (suffix(name, '_u')) AS u,
    avg(value) FILTER (suffix(name, '_lod')) AS lod,
    CASE max(value) FILTER (suffix(name, '_flag'))
        WHEN 0 THEN 'good' WHEN 1 THEN 'reduced' ELSE 'suspect' END AS quality,
    mr - u < lod AS below_lod
FROM long_readings JOIN air_mass_labels USING (flight_id)
WHERE source = 'nox_readings' AND regexp_full_match(name, 'no2?_(mr|u|lod|flag)')
    AND ts BETWEEN start_ts AND end_ts AND file_id IN (SELECT file_id FROM current_files)
GROUP BY 1, 2, 3, 4
HAVING (max(value) FILTER (suffix(name, '_flag')) > 2) IS NOT TRUE
