WITH fields AS (
    SELECT source_file, row_idx, present_fields,
           if(contains(present_fields, 'country'), country, 'Unknown') AS country,
           trim(replace(value_kusd, ',', ''), {{white_space}}) AS value_text,
           trim(replace(net_weight_mt, ',', ''), {{white_space}}) AS weight_text,
           '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$' AS number
    FROM {{harmonize_headers}}
    WHERE NOT is_ambiguous
)
SELECT source_file, row_idx, trade_date,
       year(trade_date)::INTEGER AS trade_year, month(trade_date)::INTEGER AS trade_month,
       direction, hs6, tw_name, en_name, category, country,
       coalesce(country IN ('中國大陸', '中国大陆', 'China', 'CHN'), false) AS is_focus,
       coalesce(try_cast(regexp_extract(value_text, number) AS DECIMAL(20, 3)), 0) AS value_kusd,
       CASE WHEN contains(present_fields, 'net_weight_mt')
            THEN coalesce(try_cast(regexp_extract(weight_text, number) AS DECIMAL(20, 3)), 0)
            END AS net_weight_mt
FROM fields
JOIN {{resolve_period}} USING (source_file, row_idx)
JOIN {{resolve_direction}} USING (source_file, row_idx)
JOIN {{enrich_products}} USING (source_file, row_idx)
WHERE is_tracked AND trade_date IS NOT NULL
