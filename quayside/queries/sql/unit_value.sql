WITH years AS (
    SELECT country, trade_year, sum(amount * 1000000) FILTER (measure = 'value') AS dividend,
           sum(amount * 1000) FILTER (measure = 'weight') AS divisor
    FROM {{heading_grid}}
    WHERE NOT is_partial
    GROUP BY country, trade_year
    HAVING min(partner_rank) <= 10
)
SELECT country, trade_year,
       round_even(dividend::DOUBLE / nullif(divisor, 0)::DOUBLE, 0)::BIGINT AS usd_per_ton,
       round_even(
           (sum(dividend) OVER supplier)::DOUBLE / nullif(sum(divisor) OVER supplier, 0)::DOUBLE, 0
       )::BIGINT AS overall_usd_per_ton
FROM years
WINDOW supplier AS (PARTITION BY country)
