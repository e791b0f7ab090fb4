SELECT count(*) AS row_count, min(trade_date) AS first_date,
       min(trade_date) FILTER (direction = 'I') AS first_import_date, max(trade_date) AS last_date,
       count(DISTINCT hs6) AS code_count, count(DISTINCT country) AS partner_count
FROM monthly_trade
