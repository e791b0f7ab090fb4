SELECT fields.hs6 AS code_raw, count(*) AS record_count, tariff_code, product.hs6
FROM {{harmonize_headers}} AS fields JOIN {{enrich_products}} AS product USING (source_file, row_idx)
GROUP BY ALL
