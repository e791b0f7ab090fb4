-- The monthly fact, each row with the number of months from it to the fact's last month.
SELECT *, date_diff('month', trade_date, max(trade_date) OVER ()) AS age FROM monthly_trade
