SELECT 'customs_' || direction || '_202403_202602.csv' AS extract_name,
       trade_date, direction, hs6, country, value_kusd, net_weight_mt
FROM monthly_trade
WHERE trade_date BETWEEN DATE '2024-03-01' AND DATE '2026-02-01'
  AND direction IN ('I', 'E')
  AND hs6 IN (SELECT hs6 FROM {{product_catalog}})
