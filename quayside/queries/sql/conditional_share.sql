SELECT trade_date, category, sum(value_kusd)::DECIMAL(30, 3) AS total_kusd,
       sum(if(is_focus, value_kusd, 0))::DECIMAL(30, 3) AS focus_kusd,
       (focus_kusd * 100000)::DOUBLE / nullif(total_kusd * 1000, 0)::DOUBLE AS focus_pct
FROM monthly_trade
WHERE direction = 'I'
GROUP BY trade_date, category
