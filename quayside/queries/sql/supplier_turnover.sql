WITH suppliers AS {{yearly_suppliers}},
year_before AS (SELECT hs6, trade_year + 1 AS trade_year, country, amount AS earlier FROM suppliers)
SELECT hs6, trade_year, count(amount + earlier)::INTEGER AS kept_count,
       count(*) FILTER (earlier IS NULL)::INTEGER AS gained_count,
       count(*) FILTER (amount IS NULL)::INTEGER AS lost_count,
       coalesce(sum(amount) FILTER (earlier IS NULL), 0)::DECIMAL(30, 3) AS gained_kusd,
       coalesce(sum(earlier) FILTER (amount IS NULL), 0)::DECIMAL(30, 3) AS lost_kusd
FROM suppliers FULL JOIN year_before USING (hs6, trade_year, country)
WHERE trade_year > (SELECT min(trade_year) FROM monthly_trade WHERE direction = 'I')
  AND trade_year <= (SELECT max(trade_year) FROM monthly_trade WHERE direction = 'I')
GROUP BY ALL
