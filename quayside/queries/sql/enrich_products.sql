WITH records AS (
    SELECT source_file, row_idx, translate(hs6, '.-' || {{white_space}}, '') AS tariff_code
    FROM {{harmonize_headers}}
)
SELECT source_file, row_idx, tariff_code, tariff_code[1:6] AS hs6, ord IS NOT NULL AS is_tracked,
       if(ord IS NULL, 'Unknown', category) AS category,
       if(ord IS NULL, tariff_code[1:6], tw_name) AS tw_name,
       if(ord IS NULL, tariff_code[1:6], en_name) AS en_name
FROM records LEFT JOIN {{product_catalog}} AS catalog ON catalog.hs6 = tariff_code[1:6]
