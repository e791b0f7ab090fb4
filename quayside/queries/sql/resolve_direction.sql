SELECT source_file, row_idx,
       CASE WHEN contains(direction_raw, '進口') THEN 'I'
            WHEN contains(direction_raw, '出口') THEN 'E'
            WHEN contains(present_fields, 'direction_raw') THEN '?'
            WHEN regexp_matches(upper(source_file), '^I_|_I_|IMPORT|進口') THEN 'I'
            WHEN regexp_matches(upper(source_file), '^E_|_E_|EXPORT|出口') THEN 'E'
            ELSE '?' END AS direction,
       if(contains(present_fields, 'direction_raw'), 'column', 'file_name') AS decided_by
FROM {{harmonize_headers}}
