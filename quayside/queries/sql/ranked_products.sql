-- Every imported code with its rank by all-time value, and the labels of its earliest row.
SELECT hs6, row_number() OVER (ORDER BY sum(value_kusd) DESC, hs6)::INTEGER AS place,
       sum(value_kusd)::DECIMAL(30, 3) AS total_kusd,
       coalesce(sum(value_kusd) FILTER (is_focus), 0)::DECIMAL(30, 3) AS focus_kusd,
       first(en_name ORDER BY trade_date, en_name, category) AS first_name,
       first(category ORDER BY trade_date, en_name, category) AS first_category
FROM monthly_trade
WHERE direction = 'I'
GROUP BY hs6
