WITH importer AS (
    SELECT trade_year, sum(value_kusd) AS importer_kusd, sum(net_weight_mt) AS importer_mt
    FROM annual_trade
    WHERE hs_code LIKE '8507%' AND contains(country_raw, 'Тайвань')
    GROUP BY trade_year
    HAVING min(months_covered) >= 12
), exporter AS (
    SELECT trade_year,
           sum(value_kusd) FILTER (country = '烏克蘭') AS direct_kusd,
           sum(net_weight_mt) FILTER (country = '烏克蘭') AS direct_mt,
           sum(value_kusd) FILTER (country = '波蘭') AS poland_kusd,
           sum(net_weight_mt) FILTER (country = '波蘭') AS poland_mt,
           sum(value_kusd) FILTER (country = '捷克') AS czech_kusd,
           sum(net_weight_mt) FILTER (country = '捷克') AS czech_mt
    FROM monthly_trade
    WHERE direction = 'E' AND hs6 LIKE '8507%'
    GROUP BY trade_year
)
SELECT trade_year, coalesce(COLUMNS('_(kusd|mt)$'), 0)::DECIMAL(30, 3)
FROM importer LEFT JOIN exporter USING (trade_year)
