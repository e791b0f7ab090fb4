WITH whole AS (
    SELECT hs6, trade_year, sum(value_kusd)::DECIMAL(30, 3) AS total_kusd
    FROM monthly_trade WHERE direction = 'I' GROUP BY ALL
), part AS (
    SELECT hs6, trade_year, sum(value_kusd) AS amount
    FROM monthly_trade WHERE direction = 'I' AND is_focus GROUP BY ALL
)
SELECT hs6, trade_year, total_kusd, coalesce(amount, 0)::DECIMAL(30, 3) AS focus_kusd,
       (focus_kusd * 100000)::DOUBLE / nullif(total_kusd * 1000, 0)::DOUBLE AS focus_pct
FROM whole LEFT JOIN part USING (hs6, trade_year)
