-- The accepted extract records, each as a version of one figure.
SELECT trade_date, direction, tariff_code, coalesce(country, 'Unknown') AS country, accepted.hs6,
       value_kusd, net_weight_mt, source_file, row_idx, arrived_at
FROM {{conform_schema}} AS accepted
JOIN {{enrich_products}} USING (source_file, row_idx)
JOIN extract_rows USING (source_file, row_idx)
