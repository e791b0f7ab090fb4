WITH sums AS (
    SELECT hs6,
           coalesce(sum(value_kusd) FILTER (direction = 'I' AND is_recent), 0) AS imported,
           coalesce(sum(value_kusd) FILTER (direction = 'I' AND is_recent AND is_focus), 0) AS focus,
           coalesce(sum(value_kusd) FILTER (direction = 'E' AND is_recent), 0) AS exported
    FROM (
        SELECT *, trade_date + INTERVAL 11 MONTH >= max(trade_date) FILTER (direction = 'I') OVER () AS is_recent
        FROM monthly_trade
    )
    GROUP BY hs6
    HAVING bool_or(direction = 'I')
)
SELECT ord, hs6, if(length(hs6) = 6, hs6[1:4] || '.' || hs6[5:6], hs6) AS hs_code,
       trim(split_part(category, '(', 1), {{white_space}}) AS category, tw_name,
       imported::DOUBLE / 1000 AS import_12m_usd_m,
       if(imported > 0, (focus * 100000)::DOUBLE / (imported * 1000)::DOUBLE, 0) AS focus_pct_12m,
       exported::DOUBLE / 1000 AS export_12m_usd_m,
       CASE WHEN imported <= 0 THEN 'low'
            WHEN focus * 10000 >= imported * 6995 THEN 'high'
            WHEN focus * 10000 >= imported * 3995 THEN 'medium'
            ELSE 'low' END AS risk_band
FROM {{product_catalog}} JOIN sums USING (hs6)
