SELECT source_file, count(*) AS record_count, trade_year, months_covered, period_label
FROM sheet_rows JOIN {{workbook_periods}} USING (source_file)
GROUP BY ALL
