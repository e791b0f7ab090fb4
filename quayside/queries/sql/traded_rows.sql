-- The annual rows that show any trade, with their heading and with 0 for a missing measure.
SELECT hs_code[1:4] AS heading,
       * REPLACE (coalesce(value_kusd, 0) AS value_kusd, coalesce(net_weight_mt, 0) AS net_weight_mt)
FROM annual_trade
WHERE value_kusd > 0 OR net_weight_mt > 0
