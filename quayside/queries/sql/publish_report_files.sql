WITH amounts AS (
    SELECT country, trade_year, amount FROM {{heading_amounts}} WHERE measure = 'value'
), records AS (
    SELECT 'by_country_year.csv' AS file_name, row_number() OVER (ORDER BY country) AS line,
           ['Country'] || list(trade_year::VARCHAR ORDER BY trade_year) AS headers,
           [country] AS texts,
           [NULL] || list(coalesce(amount, 0) ORDER BY trade_year) AS numbers
    FROM (SELECT DISTINCT country FROM amounts)
    CROSS JOIN (SELECT DISTINCT trade_year FROM amounts)
    LEFT JOIN amounts USING (country, trade_year)
    GROUP BY country
    UNION ALL
    SELECT 'ranking_' || measure || '.csv',
           row_number() OVER (PARTITION BY measure ORDER BY trade_year),
           ['Year', '#1 Country', '#1 ' || unit, '#2 Country', '#2 ' || unit, '#3 Country',
            '#3 ' || unit, 'Taiwan Rank', 'Taiwan ' || unit],
           [NULL, rank1_country, NULL, rank2_country, NULL, rank3_country, NULL,
            if(watched_rank IS NULL, 'N/A', NULL)],
           [trade_year, NULL, rank1_amount, NULL, rank2_amount, NULL, rank3_amount, watched_rank,
            watched_amount]
    FROM (SELECT *, if(measure = 'value', 'Value (TUSD)', 'Weight (t)') AS unit FROM {{ranking_table}})
    UNION ALL
    SELECT 'summary.csv', row_number() OVER (ORDER BY trade_year, period_label),
           ['Year', 'Period', 'Import_Value_TUSD', 'Import_NetWeight_t', 'HS_Codes',
            'Import_Value_USD_M'],
           [NULL, period_label, NULL, NULL, hs_codes],
           [trade_year, NULL, value_kusd, net_weight_mt, NULL, value_usd_m]
    FROM {{partner_summary}}
)
SELECT file_name, line - 1 AS record_idx, unnest(range(len(headers)))::INTEGER AS column_idx,
       unnest(headers) AS header_text, unnest(texts) AS cell_text,
       unnest(numbers)::DECIMAL(30, 3) AS cell_number
FROM records
