WITH imports AS (
    SELECT * FROM monthly_trade
    WHERE direction = 'I' AND hs6 IN (SELECT hs6 FROM {{product_catalog}})
), leaders AS (
    SELECT hs6, country,
           row_number() OVER (PARTITION BY hs6 ORDER BY sum(value_kusd) DESC, country) AS place
    FROM imports
    WHERE country IS NOT NULL
    GROUP BY hs6, country
    QUALIFY place <= 5 AND country <> '其他'
)
SELECT hs6, trade_year, if(place IS NULL, '其他', country) AS partner,
       coalesce(place, 6)::INTEGER AS display_order,
       (sum(value_kusd) * 1000)::DECIMAL(30, 3) AS value_usd,
       sum(value_kusd)::DOUBLE / 1000 AS value_usd_m
FROM imports LEFT JOIN leaders USING (hs6, country)
GROUP BY ALL
