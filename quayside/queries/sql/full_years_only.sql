SELECT country, trade_year, value_kusd, net_weight_mt
FROM {{rank_in_period}} JOIN {{partial_years}} USING (heading, trade_year)
WHERE heading = '8507' AND NOT is_partial
