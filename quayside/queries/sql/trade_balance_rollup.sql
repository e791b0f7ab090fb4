WITH grains AS (
    SELECT 'product' AS grain, * FROM monthly_trade
    UNION ALL SELECT 'category', * REPLACE ('ALL' AS hs6) FROM monthly_trade
    UNION ALL SELECT 'total', * REPLACE ('ALL' AS hs6, 'ALL' AS category) FROM monthly_trade
)
SELECT trade_year, grain, category, hs6,
       coalesce(sum(value_kusd) FILTER (direction = 'I'), 0)::DECIMAL(30, 3) AS import_kusd,
       coalesce(sum(value_kusd) FILTER (direction = 'E'), 0)::DECIMAL(30, 3) AS export_kusd,
       (export_kusd - import_kusd)::DECIMAL(30, 3) AS balance_kusd,
       (coalesce(sum(value_kusd) FILTER (direction = 'I' AND is_focus), 0) * 100000)::DOUBLE
           / nullif(import_kusd * 1000, 0)::DOUBLE AS focus_pct
FROM grains
WHERE direction IN ('I', 'E')
GROUP BY trade_year, grain, category, hs6
