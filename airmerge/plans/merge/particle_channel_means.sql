-- Uses: tidy_aerosol, tidy_black_carbon
FROM tidy_aerosol UNPIVOT INCLUDE NULLS (mean FOR channel IN (chl, nh4, no3, org, so4))
UNION ALL
FROM tidy_black_carbon UNPIVOT INCLUDE NULLS (mean FOR channel IN (mass_bc_ugm3, n_bc))
