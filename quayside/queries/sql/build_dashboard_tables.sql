SELECT 'import_trend_by_category' AS report, strftime(trade_date, '%Y-%m') AS period_label,
       '' AS hs6, category AS series, value_usd::DOUBLE AS amount
FROM {{import_trend_by_category}}
UNION ALL SELECT 'top_product_trend', strftime(trade_date, '%Y-%m'), hs6, en_name, value_usd
FROM {{top_product_trend}}
UNION ALL SELECT 'dependency_by_product', '', hs6, en_name, focus_pct
FROM {{dependency_by_product}}
UNION ALL SELECT 'dependency_trend', strftime(trade_date, '%Y-%m'), hs6, en_name, focus_pct
FROM {{dependency_trend}}
UNION ALL SELECT 'product_partner_mix', trade_year::VARCHAR, hs6, partner, value_usd
FROM {{product_partner_mix}}
UNION ALL SELECT 'destination_mix_monthly', strftime(trade_date, '%Y-%m'), '', partner, value_usd
FROM {{destination_mix_monthly}}
UNION ALL SELECT 'destination_mix_annual', trade_year::VARCHAR, '', partner, value_usd
FROM {{destination_mix_annual}}
UNION ALL SELECT 'destination_trend', strftime(trade_date, '%Y-%m'), '', partner, value_usd
FROM {{destination_trend}}
UNION ALL SELECT 'top_destinations', '', '', country, value_usd_bn
FROM {{top_destinations}}
UNION ALL SELECT 'top_destinations_12m', '', '', country, value_usd_bn
FROM {{top_destinations_12m}}
UNION ALL SELECT 'product_scorecard', '', hs6, risk_band, focus_pct_12m
FROM {{product_scorecard}}
