SELECT source_file, row_idx,
       last_value(country_raw IGNORE NULLS) OVER so_far AS country_raw,
       max(row_idx) FILTER (sheet_rows.country_raw IS NOT NULL) OVER so_far AS block_row_idx,
       hs_code
FROM sheet_rows
WINDOW so_far AS (PARTITION BY source_file ORDER BY row_idx)
