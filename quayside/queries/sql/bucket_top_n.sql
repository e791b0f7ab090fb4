WITH leaders AS (
    SELECT category, country,
           row_number() OVER (PARTITION BY category ORDER BY sum(value_kusd) DESC, country) AS place
    FROM monthly_trade
    WHERE direction = 'I' AND country IS NOT NULL
    GROUP BY category, country
    QUALIFY place <= 5 AND country <> '其他'
)
SELECT category, trade_year, if(place IS NULL, '其他', country) AS partner,
       coalesce(place, 6)::INTEGER AS display_order, sum(value_kusd)::DECIMAL(30, 3) AS value_kusd
FROM monthly_trade LEFT JOIN leaders USING (category, country)
WHERE direction = 'I'
GROUP BY ALL
