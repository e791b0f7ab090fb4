SELECT DISTINCT trade_date, trade_year, trade_month, direction, hs6,
       listed.tw_name, listed.en_name, listed.category, country,
       coalesce(country IN ('中國大陸', '中国大陆', 'China', 'CHN'), false) AS is_focus,
       value_kusd, net_weight_mt
FROM monthly_trade JOIN {{product_catalog}} AS listed USING (hs6)
