SELECT *,
       row_number() OVER (market ORDER BY value_kusd DESC, country)::INTEGER AS value_rank,
       row_number() OVER (market ORDER BY net_weight_mt DESC, country)::INTEGER AS weight_rank
FROM (
    SELECT heading, trade_year, country, sum(value_kusd)::DECIMAL(30, 3) AS value_kusd,
           sum(net_weight_mt)::DECIMAL(30, 3) AS net_weight_mt
    FROM {{traded_rows}}
    GROUP BY ALL
)
WINDOW market AS (PARTITION BY heading, trade_year)
