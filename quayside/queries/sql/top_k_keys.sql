SELECT country, sum(value_kusd)::DECIMAL(30, 3) AS value_kusd,
       row_number() OVER (ORDER BY sum(value_kusd) DESC, country)::INTEGER AS rank
FROM monthly_trade
WHERE direction = 'I' AND country IS NOT NULL
GROUP BY country
QUALIFY rank <= 15
