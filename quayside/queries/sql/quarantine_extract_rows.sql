SELECT source_file, row_idx,
       CASE WHEN period_source IS NULL THEN 'no_period_columns'
            WHEN NOT contains(present_fields, 'hs6') THEN 'no_code_column'
            WHEN is_ambiguous THEN 'ambiguous_header'
            WHEN NOT is_tracked THEN 'untracked_code'
            WHEN trade_date IS NULL THEN 'bad_date' END AS reason,
       fields.hs6 AS code_raw
FROM {{harmonize_headers}} AS fields
JOIN {{resolve_period}} USING (source_file, row_idx)
JOIN {{enrich_products}} USING (source_file, row_idx)
WHERE reason IS NOT NULL
