WITH leaders AS (
    SELECT country, display_order AS place FROM {{top_destinations}}
    WHERE display_order <= 6 AND country <> '其他'
)
SELECT trade_year, if(place IS NULL, '其他', country) AS partner, coalesce(place, 7) AS display_order,
       (sum(value_kusd) * 1000)::DECIMAL(30, 3) AS value_usd
FROM {{battery_exports}} LEFT JOIN leaders USING (country)
GROUP BY ALL
