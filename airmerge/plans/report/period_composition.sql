-- Uses: campaign_merge
WITH near AS (
    SELECT label_id, l.flight_id, air_mass, ts BETWEEN start_ts AND end_ts AS is_inside,
        unnest(['o3_teco', 'rh_liq', 'no_mr', 'no2_mr', 'co2_drymole', 'ch4_drymole', 'org',
            'mass_bc_ugm3']) AS name,
        unnest([o3_teco, rh_liq, no_mr, no2_mr, co2_drymole, ch4_drymole, org, mass_bc_ugm3])
            AS value
    FROM air_mass_labels l
    LEFT JOIN campaign_merge m ON m.flight_id = l.flight_id AND start_ts <= end_ts
        AND ts BETWEEN start_ts - INTERVAL 120 SECOND AND end_ts + INTERVAL 120 SECOND
)
SELECT label_id, name, flight_id, air_mass, count(value) FILTER (is_inside) AS n_inside,
    count(value) FILTER (NOT is_inside) AS n_around, avg(value) FILTER (is_inside) AS mean_inside,
    median(value) FILTER (NOT is_inside) AS background
FROM near
GROUP BY ALL
