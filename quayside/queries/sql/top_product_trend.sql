SELECT trade_date, hs6, en_name, hs6 || ' ' || en_name AS label,
       (sum(value_kusd) * 1000)::DECIMAL(30, 3) AS value_usd
FROM monthly_trade JOIN {{ranked_products}} USING (hs6)
WHERE direction = 'I' AND place <= 8
GROUP BY ALL
