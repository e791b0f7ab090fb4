-- The sheet rows under the heading in workbooks with a year, typed and translated.
WITH trimmed AS (
    SELECT source_file, row_idx, trade_year, months_covered, period_label,
           coalesce(trim(filled.country_raw, {{white_space}}), 'Unknown') AS country_raw,
           trim(sheet_rows.hs_code, {{white_space}}) AS hs_code,
           trim(description, {{white_space}}) AS description
    FROM sheet_rows
    JOIN {{fill_down}} AS filled USING (source_file, row_idx)
    JOIN {{workbook_periods}} USING (source_file)
    WHERE trade_year IS NOT NULL AND sheet_rows.hs_code LIKE '8507%'
), amounts AS (
    SELECT source_file, row_idx,
           max(single_partner_amount) FILTER (measure = 'value') AS value_kusd,
           max(single_partner_amount) FILTER (measure = 'weight') AS net_weight_mt
    FROM {{clean_measures}}
    GROUP BY ALL
), entries AS {{dictionary}}
SELECT source_file, row_idx, trade_year, months_covered, period_label, country_raw,
       coalesce(partner.target_name, country_raw) AS country, hs_code,
       coalesce(goods.target_name, description) AS description, value_kusd, net_weight_mt
FROM trimmed
JOIN amounts USING (source_file, row_idx)
LEFT JOIN entries AS partner ON partner.name_kind = 'country' AND partner.source_name = country_raw
LEFT JOIN entries AS goods ON goods.name_kind = 'description' AND goods.source_name = description
