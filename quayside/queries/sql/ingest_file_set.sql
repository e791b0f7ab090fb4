SELECT 'monthly' AS feed, file_name, octet_length(file_bytes) AS size_bytes,
       CASE WHEN regexp_matches(upper(file_name), '^I_|_I_|IMPORT|進口') THEN 'I'
            WHEN regexp_matches(upper(file_name), '^E_|_E_|EXPORT|出口') THEN 'E'
            ELSE '?' END AS direction,
       NULL::INTEGER AS trade_year, NULL::INTEGER AS months_covered, NULL::VARCHAR AS period_label
FROM extract_files
WHERE suffix(file_name, '.csv')
UNION ALL
SELECT 'annual', file_name, octet_length(file_bytes), NULL, trade_year, months_covered, period_label
FROM workbook_files JOIN {{workbook_periods}} ON source_file = file_name
WHERE suffix(file_name, '.xlsx')
