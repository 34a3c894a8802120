-- Uses: report_base, tidy_aerosol, tidy_black_carbon
FROM (
    SELECT unnest(['AMS', 'AMS', 'AMS', 'AMS', 'AMS', 'SP2', 'SP2', 'SP2']) AS instrument,
        flight_id, ts,
        unnest(['alt_gin', 'nh4', 'no3', 'org', 'so4', 'alt_gin', 'mass_bc_ugm3', 'n_bc']) AS name,
        (epoch(ts) - epoch(min(ts) OVER (PARTITION BY flight_id)))::BIGINT AS elapsed_s,
        unnest([
            'Altitude / m', 'NH<sub>4</sub> / &mu;g m<sup>-3</sup>',
            'NO<sub>3</sub> / &mu;g m<sup>-3</sup>', 'Organic / &mu;g m<sup>-3</sup>',
            'SO<sub>4</sub> / &mu;g m<sup>-3</sup>', 'Altitude / m',
            'Black Carbon Mass / &mu;g m<sup>-3</sup>', 'Black Carbon Number / cm<sup>-3</sup>'
        ]) AS label,
        unnest([alt_gin, nh4, no3, org, so4, alt_gin, mass_bc_ugm3, n_bc]) AS value
    FROM report_base
    LEFT JOIN tidy_aerosol USING (flight_id, ts)
    LEFT JOIN tidy_black_carbon USING (flight_id, ts)
)
QUALIFY count(value) FILTER (name <> 'alt_gin') OVER (PARTITION BY instrument, flight_id) > 0
