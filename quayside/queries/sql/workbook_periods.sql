-- The year and period in the name of every known workbook.
SELECT source_file,
       try_cast(regexp_extract(source_file, '[0-9]{4}') AS INTEGER) AS trade_year,
       coalesce(nullif(regexp_extract(source_file, '(?i)^[0-9]+[\s\p{Z}]*month'), ''), '?') AS period_label,
       if(period_label = '?', 12, try_cast(regexp_extract(source_file, '^[0-9]+') AS INTEGER)) AS months_covered
FROM (SELECT source_file FROM sheet_rows UNION SELECT file_name FROM workbook_files)
