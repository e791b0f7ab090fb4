WITH sums AS (
    SELECT direction, hs6, trade_date, sum(value_kusd) AS value_kusd
    FROM monthly_trade WHERE direction IN ('I', 'E') GROUP BY ALL
), spans AS (
    SELECT direction, hs6, min(trade_date) AS first_date,
           max(max(trade_date)) OVER (PARTITION BY direction) AS last_date
    FROM sums GROUP BY direction, hs6
), filled AS (
    SELECT direction, hs6, trade_date, coalesce(value_kusd, 0)::DECIMAL(30, 3) AS value_kusd
    FROM (
        SELECT direction, hs6,
               unnest(generate_series(first_date, last_date, INTERVAL 1 MONTH))::DATE AS trade_date
        FROM spans
    ) LEFT JOIN sums USING (direction, hs6, trade_date)
), trends AS (
    SELECT *,
           (2 * sum(value_kusd) OVER (series ROWS BETWEEN 5 PRECEDING AND 5 FOLLOWING)
               + lag(value_kusd, 6) OVER series + lead(value_kusd, 6) OVER series)::DOUBLE / 24
               AS trend_kusd
    FROM filled WINDOW series AS (PARTITION BY direction, hs6 ORDER BY trade_date)
), effects AS (
    SELECT direction, hs6, month(trade_date) AS month, avg(value_kusd::DOUBLE - trend_kusd) AS effect
    FROM trends GROUP BY ALL
), seasons AS (
    SELECT direction, hs6, month,
           if(count(effect) OVER series = 12, effect - avg(effect) OVER series, NULL) AS seasonal_kusd
    FROM effects WINDOW series AS (PARTITION BY direction, hs6)
)
SELECT direction, hs6, trade_date, value_kusd, trend_kusd, seasonal_kusd,
       value_kusd::DOUBLE - seasonal_kusd AS adjusted_kusd
FROM (SELECT *, month(trade_date) AS month FROM trends) JOIN seasons USING (direction, hs6, month)
