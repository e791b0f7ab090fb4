WITH cells AS (
    SELECT source_file, row_idx, 'value' AS measure, replace(value_raw, ',', '') AS cell FROM sheet_rows
    UNION ALL
    SELECT source_file, row_idx, 'weight', replace(weight_raw, ',', '') FROM sheet_rows
), texts AS (
    SELECT *, trim(cell, {{white_space}}) AS spaced,
           trim(replace(cell, ' ', ''), {{white_space}}) AS tight,
           '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$' AS number
    FROM cells
)
SELECT source_file, row_idx, measure,
       coalesce(try_cast(regexp_extract(spaced, number) AS DECIMAL(20, 3)), 0) AS monthly_amount,
       coalesce(try_cast(regexp_extract(tight, number) AS DECIMAL(20, 3)), 0) AS all_partner_amount,
       try_cast(regexp_extract(tight, number) AS DECIMAL(20, 3)) AS single_partner_amount
FROM texts
