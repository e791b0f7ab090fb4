SELECT direction, hs6, country,
       coalesce(sum(value_kusd) FILTER (age >= 3), 0)::DECIMAL(30, 3) AS prev_kusd,
       coalesce(sum(value_kusd) FILTER (age < 3), 0)::DECIMAL(30, 3) AS curr_kusd,
       (curr_kusd - prev_kusd)::DECIMAL(30, 3) AS delta_kusd,
       CASE WHEN min(age) >= 3 THEN 'previous_only' WHEN max(age) < 3 THEN 'current_only'
            ELSE 'both' END AS presence
FROM {{aged_rows}}
WHERE age < 6 AND direction IN ('I', 'E') AND country IS NOT NULL
GROUP BY direction, hs6, country
