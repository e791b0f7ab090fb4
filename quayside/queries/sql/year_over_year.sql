WITH months AS (
    SELECT direction, hs6, country, trade_date, sum(value_kusd)::DECIMAL(30, 3) AS value_kusd
    FROM monthly_trade
    WHERE direction IN ('I', 'E') AND country IS NOT NULL
    GROUP BY ALL
), year_ago AS (
    SELECT direction, hs6, country, (trade_date + INTERVAL 1 YEAR)::DATE AS trade_date,
           value_kusd AS prior_kusd
    FROM months
)
SELECT *,
       CASE WHEN prior_kusd > 0
            THEN ((value_kusd - prior_kusd) * 100000)::DOUBLE / (prior_kusd * 1000)::DOUBLE
            END AS growth_pct,
       sum(value_kusd) OVER (
           PARTITION BY direction, hs6, country, year(trade_date) ORDER BY trade_date
       )::DECIMAL(30, 3) AS ytd_kusd
FROM months LEFT JOIN year_ago USING (direction, hs6, country, trade_date)
