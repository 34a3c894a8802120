-- Uses: placed_particle_lines
SELECT path, label,
    CASE WHEN seconds IS NULL THEN 'no_time' WHEN midnight IS NULL THEN 'unknown_label'
        WHEN flight_id IS NULL THEN 'on_ground' WHEN flight_id = label THEN 'kept'
        ELSE 'moved' END AS outcome,
    flight_id, count(*) AS n_rows
FROM placed_particle_lines
GROUP BY ALL
