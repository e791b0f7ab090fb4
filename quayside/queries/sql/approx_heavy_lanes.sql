SELECT direction, hs6, country, sum(value_kusd)::DOUBLE AS estimated_kusd,
       sum(sum(value_kusd)) OVER ()::DECIMAL(30, 3) AS total_kusd
FROM monthly_trade
WHERE direction IN ('I', 'E') AND country IS NOT NULL AND value_kusd > 0
GROUP BY direction, hs6, country
QUALIFY sum(value_kusd) * 500 >= total_kusd
