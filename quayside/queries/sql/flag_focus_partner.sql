SELECT country, count(*) AS record_count,
       coalesce(country IN ('中國大陸', '中国大陆', 'China', 'CHN'), false) AS is_focus
FROM {{harmonize_headers}}
GROUP BY country
