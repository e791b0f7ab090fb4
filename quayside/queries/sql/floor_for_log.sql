SELECT country, trade_year, value_kusd, if(value_kusd < 1, 1, value_kusd) AS plotted_kusd
FROM {{rank_in_period}}
WHERE heading = '8507'
