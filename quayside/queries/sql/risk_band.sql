SELECT trade_year,
       CASE WHEN total_kusd <= 0 OR focus_pct < 39.95 THEN 'low' WHEN focus_pct < 69.95 THEN 'medium'
            ELSE 'high' END AS risk_band,
       count(*) AS product_count, sum(total_kusd)::DECIMAL(30, 3) AS total_kusd
FROM {{join_part_to_total}}
GROUP BY ALL
