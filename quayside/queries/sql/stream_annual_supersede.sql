SELECT heading, trade_year, country, months_covered,
       coalesce(sum(value_kusd), 0)::DECIMAL(30, 3) AS value_kusd,
       coalesce(sum(net_weight_mt), 0)::DECIMAL(30, 3) AS net_weight_mt
FROM (
    SELECT *, hs_code[1:4] AS heading FROM annual_trade
    QUALIFY months_covered = max(months_covered) OVER (PARTITION BY heading, trade_year)
)
GROUP BY ALL
