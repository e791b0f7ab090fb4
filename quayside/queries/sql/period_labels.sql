SELECT DISTINCT trade_date, strftime(trade_date, '%Y-%m') AS month_label,
       (trade_date - INTERVAL 2 MONTH)::DATE AS start_3m,
       (trade_date - INTERVAL 11 MONTH)::DATE AS start_12m
FROM monthly_trade
