SELECT trade_date, direction, amount::DECIMAL(30, 3) AS value_kusd,
       (amount * 1000)::DECIMAL(30, 3) AS value_usd, amount::DOUBLE / 1000 AS value_usd_m,
       amount::DOUBLE / 1000000 AS value_usd_bn
FROM (SELECT trade_date, direction, sum(value_kusd) AS amount FROM monthly_trade GROUP BY ALL)
