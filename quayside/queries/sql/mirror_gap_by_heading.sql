WITH importer AS (
    SELECT hs_code[1:4] AS heading, trade_year, coalesce(sum(value_kusd), 0) AS imported,
           min(months_covered) AS months
    FROM annual_trade
    WHERE contains(country_raw, 'Тайвань')
    GROUP BY ALL
), exporter AS (
    SELECT hs6[1:4] AS heading, trade_year, sum(value_kusd) AS exported
    FROM monthly_trade
    WHERE direction = 'E' AND country = '烏克蘭'
    GROUP BY ALL
)
SELECT heading, trade_year, coalesce(imported, 0)::DECIMAL(30, 3) AS importer_kusd,
       coalesce(exported, 0)::DECIMAL(30, 3) AS exporter_kusd,
       (importer_kusd - exporter_kusd)::DECIMAL(30, 3) AS gap_kusd,
       CASE WHEN imported IS NULL THEN 'exporter' WHEN exported IS NULL THEN 'importer'
            ELSE 'both' END AS reported_by,
       coalesce(months < 12, false) AS is_partial
FROM importer FULL JOIN exporter USING (heading, trade_year)
