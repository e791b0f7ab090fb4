SELECT hs6, trade_year, country, sum(value_kusd)::DECIMAL(30, 3) AS value_kusd
FROM monthly_trade JOIN {{ranked_products}} USING (hs6)
WHERE direction = 'I' AND place <= 8
GROUP BY ALL
