-- Uses: flight_overview, lod_comparison, region_level_samples, stratosphere_series
-- Uses: particle_series, tracks_by_altitude, tracks_by_region, canister_composition
SELECT report, flight_id, count(*) AS n_rows
FROM (
    SELECT 'flight_overview' AS report, flight_id FROM flight_overview
    UNION ALL SELECT 'lod_comparison', flight_id FROM lod_comparison
    UNION ALL SELECT 'nox_detection_series', flight_id FROM nox_detection_series
    UNION ALL SELECT 'region_level_samples', flight_id FROM region_level_samples
    UNION ALL SELECT 'stratosphere_series', flight_id FROM stratosphere_series
    UNION ALL SELECT 'particle_series', flight_id FROM particle_series
    UNION ALL SELECT 'tracks_by_altitude', flight_id FROM tracks_by_altitude
    UNION ALL SELECT 'tracks_by_region', flight_id FROM tracks_by_region
    UNION ALL SELECT 'canister_locations', flight_id FROM canister_locations
    UNION ALL SELECT 'canister_composition', flight_id FROM canister_composition
)
GROUP BY ALL
