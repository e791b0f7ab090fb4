SELECT trade_date, direction, hs6, country, value_kusd, net_weight_mt,
       value_kusd::DOUBLE * 1000 / net_weight_mt::DOUBLE AS usd_per_ton,
       median(usd_per_ton) OVER (PARTITION BY direction, hs6, trade_year) AS median_usd_per_ton
FROM monthly_trade
WHERE value_kusd > 0 AND net_weight_mt > 0
QUALIFY usd_per_ton > 10 * median_usd_per_ton OR usd_per_ton < median_usd_per_ton / 10
