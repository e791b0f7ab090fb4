WITH places AS (
    SELECT heading, country,
           row_number() OVER (PARTITION BY heading ORDER BY sum(value_kusd) DESC, country) AS place
    FROM {{traded_rows}}
    GROUP BY heading, country
    QUALIFY place <= 10 AND country <> 'Others'
), segments AS (
    SELECT heading, trade_year, if(place IS NULL, 'Others', country) AS partner,
           coalesce(place, 11)::INTEGER AS display_order, sum(value_kusd)::DECIMAL(30, 3) AS value_kusd
    FROM {{traded_rows}} LEFT JOIN places USING (heading, country)
    GROUP BY ALL
)
SELECT *, (sum(value_kusd) OVER bar - value_kusd)::DECIMAL(30, 3) AS stack_lo,
       (sum(value_kusd) OVER bar)::DECIMAL(30, 3) AS stack_hi
FROM segments
WINDOW bar AS (PARTITION BY heading, trade_year ORDER BY display_order)
