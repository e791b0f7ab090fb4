SELECT trade_year, direction, country, sum(value_kusd)::DECIMAL(30, 3) AS value_kusd
FROM monthly_trade
GROUP BY ALL
