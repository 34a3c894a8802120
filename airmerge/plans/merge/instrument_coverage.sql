-- Uses: campaign_merge
SELECT flight_id, instrument, count(*) AS n_buckets, count(value) AS n_covered,
    n_covered / n_buckets AS coverage,
    min(ts) FILTER (value IS NOT NULL) AS first_ts, max(ts) FILTER (value IS NOT NULL) AS last_ts
FROM (
    SELECT flight_id, ts,
        unnest(['position', 'ozone', 'nox', 'gas', 'ams', 'sp2']) AS instrument,
        unnest([
            coalesce(lat_gin, lon_gin, alt_gin), o3_teco, coalesce(no_mr, no2_mr),
            coalesce(co2_drymole, ch4_drymole), coalesce(chl, nh4, no3, org, so4),
            coalesce(mass_bc_ugm3, n_bc)
        ]) AS value
    FROM campaign_merge
)
GROUP BY flight_id, instrument
