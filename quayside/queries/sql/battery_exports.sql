SELECT * FROM monthly_trade WHERE direction = 'E' AND hs6 IN ('850760', '850790')
