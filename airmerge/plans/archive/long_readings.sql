-- Both tables of single readings, with NaN as null.
SELECT * REPLACE (if(isfinite(value), value, NULL) AS value)
FROM (
    SELECT 'core_readings' AS source, * FROM core_readings
    UNION ALL BY NAME
    SELECT 'nox_readings' AS source, * FROM nox_readings
)
