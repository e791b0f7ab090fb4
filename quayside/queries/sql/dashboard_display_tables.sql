WITH charts AS (
    SELECT 'product_partner_mix' AS report, trade_year::VARCHAR AS period_label, hs6,
           partner, display_order, value_usd
    FROM {{product_partner_mix}}
    UNION ALL
    SELECT 'destination_mix_monthly', strftime(trade_date, '%Y-%m'), '', partner, display_order, value_usd
    FROM {{destination_mix_monthly}}
    UNION ALL
    SELECT 'destination_mix_annual', trade_year::VARCHAR, '', partner, display_order, value_usd
    FROM {{destination_mix_annual}}
    UNION ALL
    SELECT 'destination_trend', strftime(trade_date, '%Y-%m'), '', partner, display_order, value_usd
    FROM {{destination_trend}}
)
SELECT report, period_label, hs6, partner,
       trim(concat(if(partner = '其他', NULL, flag_text), ' ', partner), {{white_space}}) AS partner_display,
       display_order, value_usd
FROM charts LEFT JOIN partner_flags ON partner = country
