-- Under the heading, each supplier's amount and rank per measure and year.
SELECT unnest(['value', 'weight']) AS measure, country, trade_year,
       unnest([value_kusd, net_weight_mt]) AS amount, unnest([value_rank, weight_rank]) AS place
FROM {{rank_in_period}}
WHERE heading = '8507'
