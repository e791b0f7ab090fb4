SELECT * FROM monthly_trade ORDER BY trade_date, direction, hs6, country NULLS LAST
