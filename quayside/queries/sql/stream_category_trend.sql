SELECT trade_date, direction, category, count(*) AS row_count,
       (sum(value_kusd) * 1000)::DECIMAL(30, 3) AS value_usd,
       (coalesce(sum(value_kusd) FILTER (is_focus), 0) * 1000)::DECIMAL(30, 3) AS focus_usd
FROM monthly_trade
GROUP BY ALL
