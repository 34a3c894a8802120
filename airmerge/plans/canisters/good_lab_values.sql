-- Each laboratory line with its good values.
SELECT sample_id, lower(flight) AS flight_id, swas_case, swas_bottle, start_sample_date_time,
    stop_sample_date_time, gc_date_time, comments,
    if(ethane_flag = 0 AND isfinite(ethane_ppb_v), ethane_ppb_v, NULL) AS ethane,
    if(propane_flag = 0 AND isfinite(propane_ppb_v), propane_ppb_v, NULL) AS propane,
    if(iso_butane_flag = 0 AND isfinite(iso_butane_ppb_v), iso_butane_ppb_v, NULL) AS iso_butane,
    if(n_butane_flag = 0 AND isfinite(n_butane_ppb_v), n_butane_ppb_v, NULL) AS n_butane,
    if(acetylene_flag = 0 AND isfinite(acetylene_ppb_v), acetylene_ppb_v, NULL) AS acetylene,
    if(cis_2_butene_flag = 0 AND isfinite(cis_2_butene_ppb_v), cis_2_butene_ppb_v, NULL)
        AS cis_2_butene,
    if(benzene_flag = 0 AND isfinite(benzene_ppb_v), benzene_ppb_v, NULL) AS benzene,
    if(toluene_flag = 0 AND isfinite(toluene_ppb_v), toluene_ppb_v, NULL) AS toluene,
    list_contains([*COLUMNS('_flag$')], 0) AS any_good
FROM lab_samples
