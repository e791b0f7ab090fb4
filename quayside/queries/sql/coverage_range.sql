WITH months AS (
    SELECT *, max(trade_date) OVER (PARTITION BY direction) AS latest,
           lag(trade_date) OVER (PARTITION BY direction, hs6 ORDER BY trade_date) AS previous
    FROM (SELECT DISTINCT direction, hs6, trade_date FROM monthly_trade)
)
SELECT direction, hs6, min(trade_date) AS first_date, max(trade_date) AS last_date,
       count(*)::INTEGER AS months_present,
       (date_diff('month', first_date, last_date) + 1 - count(*))::INTEGER AS months_missing,
       coalesce(max(date_diff('month', previous, trade_date)) - 1, 0)::INTEGER AS longest_gap,
       date_diff('month', last_date, max(latest))::INTEGER AS months_behind
FROM months
GROUP BY direction, hs6
