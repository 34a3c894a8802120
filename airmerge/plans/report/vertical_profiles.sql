-- Uses: report_base, campaign_merge
SELECT name, alt_bin, count(*) AS n_values, count(DISTINCT flight_id) AS n_flights,
    avg(value) AS mean_value, quantile_cont(value, 0.25) AS p25, quantile_cont(value, 0.5) AS p50,
    quantile_cont(value, 0.75) AS p75
FROM (SELECT m.*, alt_bin FROM campaign_merge m JOIN report_base USING (flight_id, ts))
UNPIVOT (value FOR name IN (
    o3_teco, rh_liq, no_mr, no2_mr, co2_drymole, ch4_drymole, org, so4, mass_bc_ugm3
))
WHERE alt_bin IS NOT NULL
GROUP BY ALL
