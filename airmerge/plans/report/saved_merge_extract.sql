-- Uses: campaign_merge
SELECT flight_id, ts, alt_gin, no_mr, no2_mr, no_u, no2_u, no_lod, no2_lod, no3, co2_drymole
FROM campaign_merge
WHERE flight_id NOT IN (SELECT flight_id FROM flight_list WHERE test_flight)
