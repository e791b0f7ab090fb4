SELECT country, sum(value_kusd)::DECIMAL(30, 3) AS value_kusd
FROM {{aged_rows}}
WHERE age < 12 AND direction = 'E' AND hs6 IN ('850760', '850790') AND country IS NOT NULL
GROUP BY country
ORDER BY 2 DESC, country
LIMIT 1
