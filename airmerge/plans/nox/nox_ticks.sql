-- Uses: airborne_readings
SELECT flight_id, time_bucket(INTERVAL 100 MILLISECOND, ts) AS ts,
    split_part(name, '_', 1) AS species,
    avg(value) FILTER (suffix(name, '_mr')) AS mr_raw,
    if(mr_raw BETWEEN -1e6 AND 1e6, mr_raw, NULL) AS mr,
    avg(value) FILTER (suffix(name, '_u')) AS u,
    avg(value) FILTER (suffix(name, '_lod')) AS lod,
    max(value) FILTER (suffix(name, '_flag')) AS flag
FROM airborne_readings
WHERE source = 'nox_readings' AND regexp_full_match(name, 'no2?_(mr|u|lod|flag)')
GROUP BY 1, 2, 3
HAVING (flag > 2) IS NOT TRUE
