SELECT * FROM monthly_trade
