WITH shares AS (
    SELECT *, (amount * 100000)::DOUBLE / (sum(amount) OVER (PARTITION BY hs6, trade_year) * 1000)::DOUBLE AS pct
    FROM {{yearly_suppliers}}
)
SELECT hs6, trade_year, count(*)::INTEGER AS supplier_count, sum(amount)::DECIMAL(30, 3) AS total_kusd,
       first(country ORDER BY amount DESC, country) AS top_country, max(pct) AS top_share_pct,
       sum(pct * pct) AS hhi
FROM shares
GROUP BY hs6, trade_year
