SELECT trade_date, category, (sum(value_kusd) * 1000)::DECIMAL(30, 3) AS value_usd
FROM monthly_trade
WHERE direction = 'E'
GROUP BY ALL
