WITH recent AS (
    SELECT * FROM monthly_trade
    WHERE direction = 'I'
    QUALIFY trade_date + INTERVAL 11 MONTH >= max(trade_date) OVER ()
), at_risk AS (
    SELECT hs6, sum(value_kusd) FILTER (is_focus) AS focus
    FROM recent
    GROUP BY hs6
    HAVING sum(value_kusd) > 0 AND focus * 10000 >= sum(value_kusd) * 3995
), others AS (
    SELECT hs6, country, sum(value_kusd) AS amount
    FROM recent
    WHERE NOT is_focus AND country IS NOT NULL
    GROUP BY ALL
    HAVING amount > 0
)
SELECT hs6, country,
       row_number() OVER (PARTITION BY hs6 ORDER BY amount DESC, country)::INTEGER AS supplier_rank,
       amount::DECIMAL(30, 3) AS value_kusd,
       (amount * 100000)::DOUBLE / (focus * 1000)::DOUBLE AS cover_pct
FROM others JOIN at_risk USING (hs6)
QUALIFY supplier_rank <= 5
