-- Uses: canister_merge
SELECT sample_id, name, flight_id, alt_gin,
    if(regexp_matches(name, '[ae]ne$'), 'voc', 'other') AS kind, value
FROM canister_merge
UNPIVOT INCLUDE NULLS (value FOR name IN (
    ethane, propane, iso_butane, n_butane, acetylene, cis_2_butene, benzene, toluene,
    o3_teco, no_mr, no2_mr, co2_drymole, ch4_drymole, chl, nh4, no3, org, so4, mass_bc_ugm3, n_bc
))
