SELECT * FROM monthly_trade WHERE hs6 IN (SELECT hs6 FROM {{product_catalog}})
