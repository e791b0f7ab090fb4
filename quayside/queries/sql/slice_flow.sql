SELECT * FROM monthly_trade WHERE direction = 'I' AND hs6 <> '850760'
