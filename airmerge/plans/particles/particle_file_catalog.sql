SELECT path, split_part(path, '/', -1) AS file_name,
    CASE WHEN file_name LIKE '%AMS%' THEN 'AMS' WHEN file_name LIKE '%SP2%' THEN 'SP2'
        ELSE 'SMPS' END AS instrument,
    (file_name).regexp_replace('AMS', '').regexp_replace('SP2', '').regexp_replace('export', '')
        .regexp_replace('\.csv', '').replace('_', '').lower().regexp_replace('^\s+|\s+$', '', 'g')
        AS label
FROM particle_files
