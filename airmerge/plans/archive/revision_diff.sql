-- Uses: file_revisions, long_readings
WITH sides AS (
    SELECT f.flight_id, file_type, age, name, ts, max(value) AS value
    FROM (FROM file_revisions QUALIFY max(age) OVER (PARTITION BY flight_id, file_type) > 1) f
    JOIN long_readings USING (file_id)
    WHERE value IS NOT NULL
    GROUP BY ALL
)
SELECT flight_id, file_type, name,
    count(*) FILTER (old.value IS NULL) AS n_added,
    count(*) FILTER (new.value IS NULL) AS n_removed,
    count(*) FILTER (new.value <> old.value) AS n_changed,
    count(*) FILTER (new.value = old.value) AS n_same,
    max(abs(new.value - old.value)) AS max_abs_change
FROM (FROM sides WHERE age = 1) new
FULL JOIN (FROM sides WHERE age = 2) old USING (flight_id, file_type, name, ts)
GROUP BY ALL
