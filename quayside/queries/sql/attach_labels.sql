SELECT direction, hs6, first(en_name ORDER BY trade_date, en_name, category) AS en_name,
       first(category ORDER BY trade_date, monthly_trade.en_name, category) AS category,
       sum(value_kusd)::DECIMAL(30, 3) AS value_kusd
FROM monthly_trade
GROUP BY direction, hs6
