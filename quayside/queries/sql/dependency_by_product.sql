SELECT hs6, first_name AS en_name, first_category AS category, total_kusd, focus_kusd,
       (focus_kusd * 100000)::DOUBLE / (total_kusd * 1000)::DOUBLE AS focus_pct
FROM {{ranked_products}}
WHERE total_kusd <> 0
