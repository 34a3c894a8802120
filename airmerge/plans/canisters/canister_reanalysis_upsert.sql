-- Uses: good_lab_values
SELECT swas_case, swas_bottle, start_sample_date_time, sample_id, gc_date_time,
    ethane, propane, iso_butane, n_butane, acetylene, cis_2_butene, benzene, toluene
FROM good_lab_values
WHERE swas_case IS NOT NULL AND swas_bottle IS NOT NULL AND start_sample_date_time IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY swas_case, swas_bottle, start_sample_date_time
    ORDER BY gc_date_time DESC NULLS LAST, sample_id DESC
) = 1
