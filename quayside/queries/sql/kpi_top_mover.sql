SELECT country, sum(prev_kusd)::DECIMAL(30, 3) AS prev_kusd,
       sum(curr_kusd)::DECIMAL(30, 3) AS curr_kusd, sum(delta_kusd)::DECIMAL(30, 3) AS delta_kusd
FROM {{align_periods}}
WHERE direction = 'E' AND hs6 IN ('850760', '850790')
GROUP BY country
ORDER BY 4 DESC, country
LIMIT 1
