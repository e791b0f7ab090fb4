SELECT *, (focus_kusd * 100000)::DOUBLE / (total_kusd * 1000)::DOUBLE AS focus_pct
FROM (
    SELECT trade_date, hs6, first_name AS en_name, sum(value_kusd)::DECIMAL(30, 3) AS total_kusd,
           coalesce(sum(value_kusd) FILTER (is_focus), 0)::DECIMAL(30, 3) AS focus_kusd
    FROM monthly_trade JOIN {{ranked_products}} USING (hs6)
    WHERE direction = 'I' AND place <= 4
    GROUP BY trade_date, hs6, first_name
)
WHERE total_kusd <> 0
