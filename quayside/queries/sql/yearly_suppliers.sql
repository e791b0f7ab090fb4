-- The countries whose imports of a product in a year sum to more than 0.
SELECT hs6, trade_year, country, sum(value_kusd) AS amount
FROM monthly_trade
WHERE direction = 'I' AND country IS NOT NULL
GROUP BY ALL
HAVING amount > 0
