SELECT * FROM annual_trade
