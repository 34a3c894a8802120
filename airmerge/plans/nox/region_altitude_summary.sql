-- Uses: region_level_samples
WITH once AS (SELECT DISTINCT flight_id, ts, species, alt_band, mr FROM region_level_samples)
SELECT species, grain, region, alt_band, count(*) AS n_samples,
    count(DISTINCT flight_id) AS n_flights,
    avg(mr) AS mean_mr, median(mr) AS median_mr, max(mr) AS max_mr
FROM (
    SELECT 'region_band' AS grain, region, alt_band, species, flight_id, mr
    FROM region_level_samples
    UNION ALL SELECT 'region', region, NULL, species, flight_id, mr FROM region_level_samples
    UNION ALL SELECT 'band', NULL, alt_band, species, flight_id, mr FROM once
    UNION ALL SELECT 'all', NULL, NULL, species, flight_id, mr FROM once
)
GROUP BY ALL
