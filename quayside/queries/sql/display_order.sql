SELECT category, display_order, partner, sum(value_kusd)::DECIMAL(30, 3) AS value_kusd
FROM {{bucket_top_n}}
GROUP BY ALL
