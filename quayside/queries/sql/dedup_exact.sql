SELECT *, count(*) AS copies FROM monthly_trade GROUP BY ALL
