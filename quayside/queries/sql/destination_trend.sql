SELECT trade_date, partner, display_order, value_usd
FROM {{destination_mix_monthly}}
WHERE display_order <= 6
