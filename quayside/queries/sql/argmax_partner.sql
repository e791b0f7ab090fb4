SELECT trade_date, direction, country, sum(value_kusd)::DECIMAL(30, 3) AS value_kusd
FROM monthly_trade
WHERE country IS NOT NULL
GROUP BY trade_date, direction, country
QUALIFY 1 = row_number() OVER (PARTITION BY trade_date, direction ORDER BY sum(value_kusd) DESC, country)
