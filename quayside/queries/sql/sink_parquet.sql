SELECT trade_year, count(*) AS row_count, min(trade_date) AS first_date, max(trade_date) AS last_date,
       sum(value_kusd)::DECIMAL(30, 3) AS value_kusd,
       coalesce(sum(net_weight_mt), 0)::DECIMAL(30, 3) AS net_weight_mt,
       count(*) - count(monthly_trade.net_weight_mt) AS null_weight_rows
FROM monthly_trade
GROUP BY trade_year
