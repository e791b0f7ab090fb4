WITH items AS (
    SELECT heading, trade_year, hs_code, country,
           sum(value_kusd) AS value_kusd, sum(net_weight_mt)::DOUBLE AS tons,
           sum(value_kusd)::DOUBLE / sum(net_weight_mt)::DOUBLE AS price
    FROM {{traded_rows}} JOIN {{partial_years}} USING (heading, trade_year)
    WHERE value_kusd > 0 AND net_weight_mt > 0 AND NOT is_partial
    GROUP BY heading, trade_year, hs_code, country
), years AS (
    SELECT heading, trade_year, sum(value_kusd)::DECIMAL(30, 3) AS value_kusd,
           lag(trade_year) OVER (PARTITION BY heading ORDER BY trade_year) AS previous_year
    FROM items GROUP BY heading, trade_year
), links AS (
    SELECT years.heading, years.trade_year, count(*) AS matched_count,
           sqrt(sum(now.price * was.tons) / sum(was.price * was.tons)
                * sum(now.price * now.tons) / sum(was.price * now.tons)) AS link
    FROM years
    JOIN items AS now USING (heading, trade_year)
    JOIN items AS was
      ON (was.hs_code, was.country, was.trade_year) = (now.hs_code, now.country, previous_year)
    GROUP BY ALL
)
SELECT heading, trade_year, previous_year, coalesce(matched_count, 0) AS matched_count, value_kusd,
       100 * product(coalesce(link, 1)) OVER so_far AS price_index,
       10000 * value_kusd::DOUBLE / first(value_kusd::DOUBLE) OVER so_far / price_index AS volume_index
FROM years LEFT JOIN links USING (heading, trade_year)
WINDOW so_far AS (PARTITION BY heading ORDER BY trade_year)
